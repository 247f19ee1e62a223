"""Readers that parse service responses and exported files into rows."""
