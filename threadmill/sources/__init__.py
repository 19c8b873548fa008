"""Readers for the crawler's tables and directories, and fault-tolerant table writers."""
