"""Analyses implemented as DataFrame transformations. ``queries`` binds them to a data directory."""
