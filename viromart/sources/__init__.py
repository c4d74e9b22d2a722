"""Data sources and sinks: input files, landing tables and the warehouse."""
