"""Batch jobs that chain operators and writes, each safe to retry after a failure."""
