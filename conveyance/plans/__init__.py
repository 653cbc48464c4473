"""Multi-step jobs: ingestion, history, transform, refresh, dashboard and serving."""
