"""Incrementally maintained tables. Updates are idempotent and safe to retry after a failure."""
