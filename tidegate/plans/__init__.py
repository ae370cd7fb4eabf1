"""End-to-end jobs: the run that reconciles protection with usage, and its ingestion jobs."""
