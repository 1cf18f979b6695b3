"""Structured Streaming jobs: schema-evolving CSV ingestion from a landing folder, a keyed
current table fed by that stream, a stream-fed gold refresh and a running monthly summary."""
