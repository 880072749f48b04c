"""Structured Streaming jobs: raw ingest, per-card feature state, and the whole scoring job."""
