"""Pre-load and post-load data quality reports."""
