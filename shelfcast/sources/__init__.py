"""Readers and writers: declared-schema table reads, CSV, versioned storage."""
