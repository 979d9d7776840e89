"""Idempotent table and export sinks that are safe to retry after a failure."""
