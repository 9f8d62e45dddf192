"""Readers for stored tables, raw CSV and JSON, archives and the weather service."""
