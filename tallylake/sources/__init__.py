"""Readers and writers for input tables, CSV deliveries, the silver and gold layers, and shared storage."""
