"""Storage layer: catalog tables, CSV and JSON directories, and shared scratch storage."""
