"""Row-level expressions: numbers, text, paths and time buckets."""
