"""Batch jobs that read from and write to storage. Each is safe to retry after a failure."""
