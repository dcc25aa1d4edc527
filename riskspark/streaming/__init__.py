"""Structured Streaming jobs: scoring requests, landing-line ingestion and
running per-customer RFM."""
