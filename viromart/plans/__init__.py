"""Spark jobs. Each takes a Spark session and a data location, and returns a DataFrame."""
