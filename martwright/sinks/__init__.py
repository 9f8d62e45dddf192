"""Idempotent writers that can be rerun after an interruption without losing or duplicating rows."""
