"""Exact Jaccard self-join on word shingles using prefix filtering (PPJoin+; Xiao et al., 2008).

Text is lower-cased (A-Z only) and split on ASCII whitespace. A text with fewer words than the shingle
width yields one shingle; a null or blank text yields none and matches nothing. Shingles are compared
by hash. Documents with identical shingle sets are deduplicated before the join.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from kinetrace.llm.components import connected_components
from kinetrace.llm.corpus import read_documents
from kinetrace.llm.joins import drop_documents, keep_documents
from kinetrace.llm.scratch import materialise_and_clean_up, materialise
from kinetrace.llm.shingle_sets import BLOCK_BYTES, build_ordered_shingle_sets
from kinetrace.operators.skew import salted_join

# Each shingle's posting list is self-joined in tiles of roughly this many rows per side.
_TILE_ROWS = 256
# An anchor pass is only worthwhile while the full join would exceed this many comparisons per entry.
_COMPARISONS_PER_ENTRY = 2
_SUFFIX_PARTS = 16
_ENTRY_COLUMNS = ("shingle", "doc_id", "size", "reach", "rank")


@dataclass(frozen=True)
class PrefixIndex:
    """A materialised inverted index of shingle-set prefixes.

    ``sets`` holds the shingle sets, ``copies`` maps exact duplicates to their canonical document (``original``),
    and ``entries`` holds the prefix postings of the canonical documents. An entry's ``reach`` is the maximum
    size of another set with which its remaining shingles could still meet the threshold.
    """

    sets: DataFrame
    copies: DataFrame
    entries: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        block_bytes: int = BLOCK_BYTES,
    ) -> "PrefixIndex":
        """Build an index over the full texts of ``docs``. Columns other than ``doc_id`` and ``text`` are ignored."""
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        numerator, denominator = exact_threshold.as_integer_ratio()
        sets = materialise(
            build_ordered_shingle_sets(docs, width, exact_threshold, block_bytes),
            "shingle-sets",
        )
        sets_with_id = sets.where("doc_id IS NOT NULL")
        fingerprints = sets_with_id.where("fingerprint IS NOT NULL").select(
            "doc_id", "fingerprint"
        )
        canonical_ids = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original")
        )
        duplicates = materialise(
            salted_join(fingerprints, canonical_ids, ["fingerprint"], "doc_id").where(
                "doc_id != original"
            ),
            "copies",
        )
        min_overlap = (
            f"({numerator} * n_shingles + {denominator - 1}) div {denominator}"
        )
        prefixes = sets_with_id.where(size("shared") > 0).selectExpr(
            "doc_id",
            "fingerprint",
            "n_shingles AS size",
            "size(shared) AS n_shared",
            "shiftleft(centrality, 32) + (xxhash64(doc_id) & 4294967295) AS rank",
            f"slice(shared, 1, size(shared) - {min_overlap} + 1) AS prefix",
        )
        exploded = prefixes.join(
            duplicates, ["doc_id", "fingerprint"], "left_anti"
        ).select("*", posexplode("prefix"))
        reach = expr(
            f"(n_shared - pos) * {numerator + denominator} div {numerator} - size"
        )
        entries = exploded.withColumns({"shingle": col("col"), "reach": reach}).select(
            *_ENTRY_COLUMNS
        )
        return cls(
            sets,
            duplicates.select("doc_id", "original"),
            materialise(entries, "prefixes"),
            exact_threshold,
        )

    def links(self) -> DataFrame:
        """Return each similar pair of canonical documents once: ``doc_id``, the larger ``other_id``, ``similarity``.

        If several rows share an id, the highest similarity is used.
        """
        postings, _, _ = _find_cross_component_postings(self.entries)
        similar_pairs = self._verify(_generate_all_candidates(postings)).where(
            "similarity IS NOT NULL"
        )
        return similar_pairs.groupBy("doc_id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, its number of near duplicates. Rows with a null id are excluded.

        Exact duplicates are counted through their canonical document, without enumerating their pairs.
        Unlike ``components``, this has to verify every link between canonical documents.
        """
        ids = self.sets.select("doc_id").where("doc_id IS NOT NULL")
        members = (
            ids.join(self.copies, "doc_id", "left")
            .groupBy("doc_id")
            .agg(F.min("original").alias("original"))
        )
        members = materialise(
            members.withColumn("original", coalesce("original", "doc_id")), "originals"
        )
        group_sizes = materialise(members.groupBy("original").count(), "copy-counts")
        links = self.links().drop("similarity")
        symmetric_links = links.toDF("partner", "original").unionByName(
            links.toDF("original", "partner")
        )
        neighbour_counts = salted_join(
            symmetric_links, group_sizes, ["original"], "partner"
        ).select("partner", "count")
        totals = (
            group_sizes.union(neighbour_counts)
            .groupBy("original")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return salted_join(
            members, totals, ["original"], "doc_id", sizes=group_sizes
        ).drop("original")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for every row.

        To avoid comparing all pairs in a large cluster, each document is first compared only with its
        anchor, its most central candidate in the index. This repeats while each pass halves the remaining
        comparisons. All candidate pairs that still span components are then verified, so no connection
        is missed. Rows that share an id form one node, and a row with a null id has no component.
        """
        checked_pairs = self.copies.limit(0).toDF("doc_id", "other_id")
        links, prev_comparisons = checked_pairs, None
        postings, n_postings, n_comparisons = _find_cross_component_postings(
            self.entries
        )
        while n_comparisons:
            is_last = n_comparisons <= _COMPARISONS_PER_ENTRY * n_postings or (
                prev_comparisons is not None and 2 * n_comparisons > prev_comparisons
            )
            pairs = (
                _generate_all_candidates(postings)
                if is_last
                else _generate_anchor_candidates(postings)
            )
            pairs = pairs.join(checked_pairs, ["doc_id", "other_id"], "left_anti")
            scored_pairs = self._verify(
                pairs if is_last else _select_best_pair_per_document(pairs)
            )
            links = links.union(
                scored_pairs.where("similarity IS NOT NULL").drop("similarity")
            )
            if is_last:
                break
            links = connected_components(links)
            checked_pairs = checked_pairs.union(scored_pairs.drop("similarity"))
            prev_comparisons = n_comparisons
            postings, n_postings, n_comparisons = _find_cross_component_postings(
                postings.select(*_ENTRY_COLUMNS), links
            )
        roots = connected_components(links.union(self.copies))
        return _with_component(
            self.sets.select("doc_id", "n_shingles"), roots, "component_id"
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Materialise the candidate pairs with their ``similarity``, which is null below the threshold."""
        pairs = materialise(pairs, "candidates")
        threshold = self.threshold
        sets = self.sets.where(size("shared") > 0).select(
            "doc_id", "n_shingles", "shared"
        )
        candidate_ids = pairs.select(
            explode(array("doc_id", "other_id")).alias("doc_id")
        )
        sets = materialise(keep_documents(sets, candidate_ids), "candidate-sets")
        with_left_set = salted_join(pairs, sets, ["doc_id"], "other_id")
        right_sets = sets.toDF("other_id", "other_size", "other_shared")
        with_both_sets = salted_join(
            with_left_set,
            right_sets,
            ["other_id"],
            "doc_id",
            sizes=pairs.groupBy("other_id").count(),
        )

        def compute_similarities(
            left_shingles: pa.Array, right_shingles: pa.Array, total_sizes: pa.Array
        ) -> pa.Array:
            scores = (
                jaccard_if_similar(
                    left.values.to_numpy(), right.values.to_numpy(), total, threshold
                )
                for left, right, total in zip(
                    left_shingles, right_shingles, total_sizes.to_pylist()
                )
            )
            return pa.array(scores, pa.float64())

        total_size = col("n_shingles") + col("other_size")
        similarity = arrow_udf(compute_similarities, "double")(
            "shared", "other_shared", total_size
        )
        return materialise(
            with_both_sets.select("doc_id", "other_id", similarity.alias("similarity")),
            "verdicts",
        )


def jaccard_if_similar(
    left: np.ndarray, right: np.ndarray, total_size: int, threshold: Fraction
) -> float | None:
    """Return the Jaccard similarity of two sets, or None if it is below ``threshold``.

    ``left`` and ``right`` are the sets' sorted shared shingles, and ``total_size`` is the sum of their full sizes.
    The prefixes are intersected first. The suffix filter then partitions both suffixes at the same pivots and
    bounds each partition's overlap by its smaller side, which often rejects the pair early.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = -(-numerator * total_size // (numerator + denominator))
    if min(len(left), len(right)) < min_overlap:
        return None
    suffix_start = len(left) - min_overlap
    left_splits = np.append(
        np.arange(suffix_start, len(left), -(-min_overlap // _SUFFIX_PARTS)), len(left)
    )
    right_splits = np.append(right.searchsorted(left[left_splits[:-1]]), len(right))
    overlap = _intersection_size(left[:suffix_start], right)
    if (
        overlap + np.minimum(np.diff(left_splits), np.diff(right_splits)).sum()
        < min_overlap
    ):
        return None
    overlap += _intersection_size(left[suffix_start:], right)
    return overlap / (total_size - overlap) if overlap >= min_overlap else None


def group_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Materialise ``PrefixIndex.components`` for ``docs`` and clean up the intermediate index."""
    return materialise_and_clean_up(
        lambda: PrefixIndex.of(docs, width, threshold).components(), "near-duplicates"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the smallest id in each near-duplicate component, and deduplicate rows on ``doc_id`` and ``text``."""
    components = group_near_duplicates(docs, width, threshold)
    deduplicated = drop_documents(docs, components.where("doc_id != component_id"))
    has_duplicate_ids = (
        components.groupBy("doc_id").count().where("count > 1").count() > 0
    )
    return (
        deduplicated.dropDuplicates(["doc_id", "text"])
        if has_duplicate_ids
        else deduplicated
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, at a Jaccard threshold of 0.75 over five-word shingles."""
    return group_near_duplicates(read_documents(spark, data_dir))


def near_duplicate_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and the number of documents directly linked to it.

    ``n_links`` is null for rows with a null id. Unlike the components, it needs one comparison per link
    between distinct texts, so its cost is quadratic in the size of a near-duplicate cluster.
    """

    def build() -> DataFrame:
        index = PrefixIndex.of(read_documents(spark, data_dir))
        return index.components().join(index.link_counts(), "doc_id", "left")

    return materialise_and_clean_up(build, "near-duplicates")


def _intersection_size(values: np.ndarray, sorted_values: np.ndarray) -> int:
    return int(
        np.count_nonzero(
            sorted_values.take(sorted_values.searchsorted(values), mode="clip")
            == values
        )
    )


def _with_component(df: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", output_col), "doc_id", "left")
    return joined.withColumn(output_col, coalesce(output_col, "doc_id"))


def _find_cross_component_postings(
    entries: DataFrame, roots: DataFrame | None = None
) -> tuple[DataFrame, int, float]:
    """Return the postings of shingles that span components, their count and the estimated number of comparisons.

    Each posting carries its shingle's statistics. ``outsiders`` counts the shingle's postings outside its
    largest component; every candidate pair includes at least one of them.
    """
    anchor_columns = ("doc_id", "size", "reach", "component")
    if roots is None:
        entries = entries.withColumn("component", col("doc_id"))
        component_stats = entries.selectExpr(
            "*", "1 AS members", "size AS least_size", "reach AS most_reach"
        )
    else:
        entries = _with_component(entries, roots, "component")
        component_stats = entries.groupBy("shingle", "component").agg(
            count("*").alias("members"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.max("rank").alias("rank"),
            *(max_by(name, "rank").alias(name) for name in anchor_columns[:-1]),
        )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.sum("members").alias("count"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        max_by("component", "members").alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        F.max("rank").alias("other_rank"),
        *(max_by(name, "rank").alias(f"other_{name}") for name in anchor_columns),
    )
    shared_shingles = materialise(shingle_stats.where("count > 1"), "shared-shingles")
    shingle_stats = shared_shingles.where("outsiders > 0 AND least_size <= most_reach")
    n_postings, n_comparisons = shingle_stats.agg(
        F.sum("count"), F.sum(col("count").cast("double") * col("outsiders"))
    ).first()
    postings = salted_join(
        entries, shingle_stats, ["shingle"], "doc_id", sizes=shared_shingles
    )
    postings = postings.where("least_size <= reach AND size <= most_reach").drop(
        "least_size", "most_reach"
    )
    return (
        materialise(postings, "open-entries") if n_comparisons else postings,
        n_postings,
        n_comparisons,
    )


def _is_candidate_pair() -> Column:
    """Return a predicate for cross-component pairs that pass the length and positional filters."""
    return expr(
        "component != other_component AND size <= other_reach AND other_size <= reach"
    )


def _canonical_pair_columns() -> list[Column]:
    return [
        least("doc_id", "other_doc_id").alias("doc_id"),
        greatest("doc_id", "other_doc_id").alias("other_id"),
    ]


def _generate_anchor_candidates(postings: DataFrame) -> DataFrame:
    """Pair each document with the anchor (most central document) of each of its shingles."""
    return (
        postings.where(_is_candidate_pair())
        .select(*_canonical_pair_columns(), col("doc_id").alias("asker"), "other_rank")
        .distinct()
    )


def _select_best_pair_per_document(pairs: DataFrame) -> DataFrame:
    best_pairs = pairs.groupBy("asker").agg(
        max_by(struct("doc_id", "other_id"), "other_rank").alias("pair")
    )
    return best_pairs.select("pair.*")


def _generate_all_candidates(postings: DataFrame) -> DataFrame:
    """Return the distinct pairs that share a prefix shingle and pass the filters. Long posting lists are tiled."""

    def assign_tiles(df: DataFrame, count_col: str, other_count_col: str) -> DataFrame:
        tile_counts = {
            name: ceil(col(name) / _TILE_ROWS) for name in (count_col, other_count_col)
        }
        return df.select(
            "shingle",
            "doc_id",
            "size",
            "reach",
            "component",
            pmod(xxhash64("doc_id"), tile_counts[count_col]).alias(f"{count_col}_tile"),
            explode(sequence(lit(0), tile_counts[other_count_col] - 1)).alias(
                f"{other_count_col}_tile"
            ),
        )

    left = assign_tiles(postings.where("component != largest"), "outsiders", "count")
    column_renames = {
        name: f"other_{name}" for name in ("doc_id", "size", "reach", "component")
    }
    right = assign_tiles(postings, "count", "outsiders").withColumnsRenamed(
        column_renames
    )
    joined = left.join(right, ["shingle", "outsiders_tile", "count_tile"])
    return (
        joined.where(_is_candidate_pair()).select(*_canonical_pair_columns()).distinct()
    )
