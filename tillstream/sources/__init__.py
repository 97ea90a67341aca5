"""Data sources and sinks: topics, tables, event files, the catalog and shared working directories."""
