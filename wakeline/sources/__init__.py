"""Readers and writers: decoded position tables, CSV feed trees, CSV exports."""
