"""Data quality checks for input files and warehouse tables."""
