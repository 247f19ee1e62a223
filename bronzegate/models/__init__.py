"""Lightweight statistical models for validating and repairing loaded data."""
