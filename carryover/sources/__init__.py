"""Data sources and sinks: stored tables, text files and the database."""
