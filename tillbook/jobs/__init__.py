"""Batch jobs that modify a warehouse. Each job commits all of its tables atomically."""
