"""Data sources and sinks: files, tables, topics and databases."""
