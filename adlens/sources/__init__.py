"""Readers of landed exports and reference lists, and the raw-table load."""
