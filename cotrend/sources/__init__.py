"""Data sources and sinks: input folders, stored tables and databases."""
