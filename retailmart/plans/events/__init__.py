"""Event log jobs: ingestion, daily metrics, monitoring and user behaviour."""
