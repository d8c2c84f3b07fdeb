"""Readers with declared schemas, and the loaders that clean raw inputs into tables."""
