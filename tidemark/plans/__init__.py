"""Jobs: the standard reports and the refresh jobs that write result tables."""
