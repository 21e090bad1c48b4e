"""Scans, sinks and parsers of the input tables."""
