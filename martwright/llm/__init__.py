"""Prepare text for training language models: filter, deduplicate, search, mix, format and pack it.

Nothing else in the library depends on this subpackage. ``queries`` applies each operator to a directory of tables.
"""
