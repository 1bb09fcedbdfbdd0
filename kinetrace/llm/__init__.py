"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null
text is treated as empty, duplicate rows are processed independently, empty input produces empty output,
and extra columns pass through, except that an output column overwrites one of the same name.
"""
