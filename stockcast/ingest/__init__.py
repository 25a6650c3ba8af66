"""Atomic, idempotent loads of CSV exports into the warehouse."""
