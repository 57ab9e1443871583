"""Readers for the log, the side inputs and stored geocoding responses."""
