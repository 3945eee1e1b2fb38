"""Structured Streaming forms of the jobs, their runner and the tables they keep."""
