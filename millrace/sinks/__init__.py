"""Idempotent sinks whose writes can be retried after a crash without duplicating rows."""
