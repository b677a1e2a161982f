"""Structured Streaming jobs over listing rows as scans arrive."""
