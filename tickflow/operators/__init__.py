"""Grouping, ordering and windowing steps shared by the batch and streaming jobs."""
