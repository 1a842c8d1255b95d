"""Readers and writers for schema-validated tables, booking log files and incremental batch tables."""
