"""Structured Streaming versions of the reports, exact once their inputs have fully arrived."""
