"""Batch jobs that move data from the source through the lake into the warehouse."""
