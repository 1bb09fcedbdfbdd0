"""Readers and writers for tables, CSV corpora and incrementally maintained output."""
