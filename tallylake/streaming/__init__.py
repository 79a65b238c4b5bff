"""Structured Streaming jobs over incoming CSV files and the live form submission feed.

Duplicates and late data can arrive months after the original, so no job uses a watermark: results do
not depend on batch boundaries, arrival order or restarts.
"""
