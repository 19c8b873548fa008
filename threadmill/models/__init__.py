"""Pluggable chat models and text encoders for jobs."""
