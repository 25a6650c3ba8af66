"""Readers and writers: stored tables, CSV exports, databases and published outputs."""
