"""Structured Streaming versions of the jobs: live ingest, publish, counts and reports."""
