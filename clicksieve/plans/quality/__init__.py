"""Jobs that profile and validate the raw click tables before a run."""
