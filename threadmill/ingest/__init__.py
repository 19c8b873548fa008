"""Ingest saved crawler responses into typed issue, comment and user tables."""
