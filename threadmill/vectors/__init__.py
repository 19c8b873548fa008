"""Stored vector collections, and exact and approximate search over them."""
