"""Restartable batch jobs composed of sources, operators and table writes."""
