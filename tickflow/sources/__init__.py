"""Readers and writers: quote tables, raw CSV files, topic logs and sinks."""
