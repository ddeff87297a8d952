"""Reusable DataFrame operators: windows over entity histories, point-in-time
lookups, conditional distinct counts, duplicate detection and graph clustering."""
