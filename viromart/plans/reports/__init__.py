"""Standard reports and catalogue lookups."""
