"""Jobs that ingest delivered runs into the warehouse."""
