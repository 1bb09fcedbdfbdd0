"""Detect benchmark passages in a corpus with a prefix-filtered set join, using only built-in functions.

Words are lower-cased (A-Z only) and delimited by non-alphanumeric ASCII characters. A window is a
sequence of consecutive words from a benchmark item, or the entire item if it is shorter than the window size.
"""

import math
import operator
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    asc_nulls_first,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from kinetrace.llm.corpus import read_benchmark, read_documents, text_or_empty
from kinetrace.llm.joins import drop_documents
from kinetrace.llm.scratch import materialise
from kinetrace.operators.frames import union_all
from kinetrace.operators.skew import salted_join

MAX_BROADCAST_BYTES = 64 << 20
_SHINGLE_WORDS = 3


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    max_mismatches: int = 0,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_scans: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` (0-based matched positions) and ``item_ids`` per document.

    Benchmark shingle frequencies are counted across the corpus. Any match with at most ``max_mismatches``
    substituted words must contain one of the window's rarest shingles, so only those are joined.
    Candidates are filtered by length and position, then verified word by word.

    The index is broadcast in chunks of about ``broadcast_bytes``, with one corpus scan per chunk, to avoid
    shuffling the texts. If that would exceed ``max_scans`` scans, a shuffle join is used instead and
    produces the same result.

    Null and wordless texts produce no words or windows. Items with a null ID are ignored, rows with the
    same ID and text are deduplicated, and other columns are dropped.
    """
    windows = materialise(
        _build_benchmark_windows(benchmark, window_size), "benchmark-windows"
    )
    shingles = _explode_window_shingles(windows)
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        _SHINGLE_WORDS
    ]
    tokenised_docs = docs.select(
        "doc_id",
        xxhash64("doc_id", text_or_empty()).alias("digest"),
        _extract_words().alias("words"),
    )
    occurrences = _explode_document_shingles(tokenised_docs, widths)

    distinct_shingles = materialise(
        shingles.select("shingle").distinct(), "benchmark-shingles"
    )
    if chunks := _portions(distinct_shingles, lit(16), broadcast_bytes, max_scans):
        frequencies = union_all(
            _count_shingles(occurrences.join(chunk, "shingle")) for chunk in chunks
        )
    else:
        frequencies = _count_shingles(occurrences).join(distinct_shingles, "shingle")
    with_frequencies = salted_join(
        shingles,
        materialise(frequencies, "shingle-frequencies"),
        ["shingle"],
        "window",
        "left",
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    # Each mismatch invalidates up to `width` shingles, and at least one must remain to match the window.
    allowed_mismatches = least(
        lit(max_mismatches), expr("(size(window) - width) div width")
    )
    ranked = with_frequencies.withColumns(
        {"allowed": allowed_mismatches, "place": row_number().over(rarest_first)}
    )
    prefixes = ranked.where("place <= allowed * width + 1 AND frequency IS NOT NULL")
    index = materialise(
        prefixes.select("shingle", "offset", "allowed", "window", "item_ids"),
        "window-prefixes",
    )

    row_bytes = 64 + octet_length(concat_ws(" " * 16, "window", "item_ids"))
    if chunks := _portions(index, row_bytes, broadcast_bytes, max_scans):
        matches = union_all(
            _verify_with_broadcast(occurrences, chunk, window_size) for chunk in chunks
        )
    else:
        matches = _verify_with_shuffle(tokenised_docs, occurrences, index, window_size)
    per_document = matches.groupBy("doc_id", "digest", "n_words").agg(
        collect_set("span").alias("spans"), collect_set("item_ids").alias("item_ids")
    )
    hit_words = flatten(
        transform("spans", lambda span: sequence(span.first, span.last))
    )
    return per_document.select(
        "doc_id",
        col("n_words").cast("long"),
        sort_array(array_distinct(hit_words)).alias("hit_words"),
        sort_array(array_distinct(flatten("item_ids"))).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop all rows of ``docs`` whose ID belongs to a document containing a benchmark window."""
    return drop_documents(
        docs, find_benchmark_overlap(docs, benchmark).where(size("hit_words") > 0)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall within ten-word benchmark windows, and which items match."""
    return find_benchmark_overlap(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def _extract_words() -> Column:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def _hash_shingle(words_column: str, start_column: str, width: Column) -> Column:
    """Hash ``width`` words starting at the position in ``start_column``. ``xxhash64`` skips nulls."""
    return xxhash64(
        *(
            when(width > k, get(words_column, col(start_column) + k))
            for k in range(_SHINGLE_WORDS)
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct ``window`` with the ``item_ids`` that contain it and its shingle ``width``."""
    items = benchmark.select(
        col("item_id").cast("string"), _extract_words().alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    exploded = items.where("item_id IS NOT NULL AND size(words) > 0").select(
        "*", explode(starts).alias("start")
    )
    windows = exploded.groupBy(
        F.slice("words", "start", window_size).alias("window")
    ).agg(collect_set("item_id").alias("item_ids"))
    return windows.withColumn("width", least(size("window"), lit(_SHINGLE_WORDS)))


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    offsets = explode(sequence(lit(0), size("window") - col("width"))).alias("offset")
    return windows.select("*", offsets).withColumn(
        "shingle", _hash_shingle("window", "offset", col("width"))
    )


def _explode_document_shingles(
    tokenised_docs: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one row per word position and shingle width. Codegen streams the rows without copying ``words``."""
    with_positions = tokenised_docs.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    with_widths = with_positions.select("*", explode(lit(widths)).alias("width"))
    return with_widths.withColumn(
        "shingle", _hash_shingle("words", "position", col("width"))
    ).drop("word", "width")


def _count_shingles(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("shingle").agg(count("*").alias("frequency"))


def _portions(
    table: DataFrame, row_bytes: Column, chunk_bytes: int, max_chunks: int
) -> list[DataFrame]:
    """Split a materialised table into broadcast chunks of about ``chunk_bytes``; return [] if over ``max_chunks``."""
    n_chunks = math.ceil((table.agg(F.sum(row_bytes)).first()[0] or 1) / chunk_bytes)
    chunk_id = pmod(xxhash64(*table.columns), lit(n_chunks))
    return (
        [broadcast(table.where(chunk_id == i)) for i in range(n_chunks)]
        if n_chunks <= max_chunks
        else []
    )


def _window_span() -> Column:
    """Return the ``first`` and ``last`` word positions of a window whose shingle at ``offset`` matches at ``position``."""
    start = col("position") - col("offset")
    return when(
        start.isNotNull(),
        struct(start.alias("first"), (start + array_size("window") - 1).alias("last")),
    )


def _is_within_bounds(n_words: Column) -> Column:
    """Check the length and positional bounds: the window must lie entirely within the text."""
    start = col("position") - col("offset")
    return (start >= 0) & (start + array_size("window") <= n_words)


def _matches_window(window_size: int) -> Column:
    start = col("position") - col("offset")
    mismatches = (
        (
            (size("window") > k) & ~get("window", k).eqNullSafe(get("words", start + k))
        ).cast("int")
        for k in range(window_size)
    )
    return _is_within_bounds(size("words")) & (
        reduce(operator.add, mismatches) <= col("allowed")
    )


def _select_match_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        "doc_id",
        "digest",
        size("words").alias("n_words"),
        _window_span().alias("span"),
        "item_ids",
    )


def _verify_with_broadcast(
    occurrences: DataFrame, index: DataFrame, window_size: int
) -> DataFrame:
    """Return the ``span`` and ``item_ids`` of each window match, keeping at least one row per document."""
    prefix_index = index.withColumnRenamed("shingle", "prefix_shingle")
    joined = occurrences.join(
        prefix_index,
        (col("shingle") == col("prefix_shingle")) & _matches_window(window_size),
        "left",
    )
    return _select_match_columns(
        joined.where("offset IS NOT NULL OR coalesce(position, 0) = 0")
    )


def _verify_with_shuffle(
    tokenised_docs: DataFrame,
    occurrences: DataFrame,
    index: DataFrame,
    window_size: int,
) -> DataFrame:
    """Like ``_verify_with_broadcast``, but shuffle-join shingle hashes to the index, then candidates to documents.

    Salting spreads the occurrences of frequent shingles across tasks to avoid skew.
    """
    shingle_positions = occurrences.select(
        "digest", size("words").alias("length"), "position", "shingle"
    )
    joined = salted_join(
        shingle_positions, index, ["shingle"], struct("digest", "position")
    )
    candidates = (
        joined.where(_is_within_bounds(col("length")))
        .distinct()
        .withColumnRenamed("digest", "candidate_of")
    )
    join_condition = (col("digest") == col("candidate_of")) & _matches_window(
        window_size
    )
    return _select_match_columns(
        tokenised_docs.join(candidates, join_condition, "left")
    )
