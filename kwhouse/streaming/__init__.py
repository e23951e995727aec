"""Structured Streaming jobs: continuous landing ingest and a continuously
maintained monthly city summary."""
