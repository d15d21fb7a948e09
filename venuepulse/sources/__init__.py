"""Readers and writers: input tables, data lake zones, JSON lines, databases and persisted state."""
