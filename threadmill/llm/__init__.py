"""Prepare a text corpus for training: filtering, deduplicating, scanning, mixing and sharding."""
