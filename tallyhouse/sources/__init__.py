"""Data sources and sinks: files, the data lake, the catalog and SQL databases."""
