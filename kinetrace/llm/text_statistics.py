"""Language-neutral statistics of a text, from built-in functions alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kinetrace.llm.corpus import make_temp_column_names, text_or_empty, expand_struct

REPEAT_WINDOW = 5

# What the quality models decide on, as SQL over the counts. A share of nothing is 0.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    # Herdan's ratio, which unlike the plain share of distinct words hardly falls as a text grows.
    "word_variety": "ln(1 + n_distinct_words) / ln(1 + greatest(n_words, 1))",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over the whole text, all 0 for a null or empty one. Words end at ASCII white space.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_punctuation`` (other ASCII marks), ``n_capitals``, ``n_digits``
    - ``n_lines`` that have a word, and ``n_dup_lines``, those of them that equal an earlier one
    - ``n_repeat_words``: words inside a window of five that the text holds twice or more
    """
    scratch = make_temp_column_names(6)
    words, lines, marks, windows, ranked, repeats = map(col, scratch)
    text = text_or_empty()
    steps = (
        regexp_extract_all(text, lit(r"\S+"), 0),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        # Prose is mostly lower case, so the character classes are counted in the little that remains.
        regexp_replace(text, r"[^!-`{-~]+", ""),
        _hash_windows(words),
        when(
            size(array_distinct(windows)) < size(windows), _sort_with_positions(windows)
        ),
        _find_repeated_positions(ranked),
    )
    for name, step in zip(scratch, steps):
        docs = docs.withColumn(name, step)

    def marks_of(characters: str) -> Column:
        return octet_length(regexp_replace(marks, f"[^{characters}]+", ""))

    symbols, capitals, digits = marks_of("#*$%&|<>"), marks_of("A-Z"), marks_of("0-9")
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": symbols,
        "n_punctuation": octet_length(marks) - symbols - capitals - digits,
        "n_capitals": capitals,
        "n_digits": digits,
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": coalesce(_count_covered_words(repeats), lit(0)),
    }
    record = struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    return expand_struct(docs, record).drop(*scratch)


def _hash_windows(words: Column) -> Column:
    """A 64-bit hash of the window that starts at each word."""
    firsts = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return transform(
        firsts,
        lambda word, at: xxhash64(
            word, *(words[at + k] for k in range(1, REPEAT_WINDOW))
        ),
    )


def _sort_with_positions(windows: Column) -> Column:
    pairs = arrays_zip(windows, sequence(lit(1), size(windows)))
    return sort_array(pairs.cast("array<struct<hash: bigint, position: int>>"))


def _find_repeated_positions(ranked: Column) -> Column:
    """In text order, the positions of the windows that equal a neighbour in hash order."""

    def is_repeated(window: Column, at: Column) -> Column:
        return (window.hash == get(ranked, at - 1).hash) | (
            window.hash == get(ranked, at + 1).hash
        )

    return sort_array(F.filter(ranked, is_repeated).position)


def _count_covered_words(positions: Column) -> Column:
    """Each window adds its words up to where the next one starts."""
    following = F.slice(positions, 2, size(positions))
    added = zip_with(
        positions,
        following,
        lambda start, then: least(then - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(added, lit(0), lambda total, more: total + more)
