"""Structured Streaming jobs: arriving uploads, edits, requests and replies kept current."""
