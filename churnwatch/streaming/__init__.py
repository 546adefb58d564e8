"""Structured Streaming jobs: event ingest, the ledger change feed and the
retention trigger."""
