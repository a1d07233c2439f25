"""Readers and writers: input tables, text extracts, databases and stored tables."""
