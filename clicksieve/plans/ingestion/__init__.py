"""Jobs that ingest newly delivered clicks into stored tables."""
