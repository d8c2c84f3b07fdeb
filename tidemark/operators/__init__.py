"""DataFrame -> DataFrame operators; lazy, no I/O, no collect."""
