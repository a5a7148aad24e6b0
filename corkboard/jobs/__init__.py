"""Batch jobs that move pins between stores. Each takes its stores from the caller."""
