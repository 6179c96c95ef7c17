"""Landed-file sources, document scans and table sinks."""
