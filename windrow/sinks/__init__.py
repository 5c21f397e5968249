"""Idempotent sinks that write each load exactly once, even when it is retried."""
