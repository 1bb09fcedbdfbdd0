"""Test that the Jaccard join finds exactly the same links and components as an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinetrace.llm.components import connected_components
from kinetrace.llm.jaccard_join import (
    PrefixIndex,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_components,
    jaccard_if_similar,
)
from kinetrace.llm.scratch import materialise
from kinetrace.operators.frames import local_table
from kinetrace.session import changed_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    mutate_words,
    make_corpus_df,
    generate_words,
    lower_ascii,
    split_words,
    with_extra_columns,
)

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def shingle_set(text, width=5):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold):
    pairs = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b
    )
    return {
        (i, j): intersection / union
        for i, j, intersection, union in pairs
        if intersection >= threshold * union
    }


def find_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    return roots


@pytest.fixture(scope="module")
def texts():
    """Generate borderline near duplicates, a chain of overlapping texts, truncated copies and shared boilerplate."""
    rng = random.Random(2)
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    footer = " ".join(generate_words(rng, 60))
    for _ in range(12):
        words = generate_words(rng, rng.randint(40, 120))
        corpus += [
            mutate_words(rng, " ".join(words), rng.randint(0, 3)) for _ in range(8)
        ]
        corpus += [
            " ".join(words[: int(len(words) * fraction)]).upper()
            for fraction in (0.6, 0.75, 0.8)
        ]
    chain_words = generate_words(rng, 400)
    corpus += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    corpus += [
        " ".join([*generate_words(rng, rng.randint(5, 25)), footer]) for _ in range(60)
    ]
    rng.shuffle(corpus)
    return corpus


def test_components_match_brute_force(spark, texts):
    shingle_sets = [shingle_set(text) for text in texts]
    docs_df = with_extra_columns(
        make_corpus_df(spark, texts), "block", "component_id", "shared"
    )
    actual = collect_sorted_by_id(
        PrefixIndex.of(docs_df, block_bytes=20_000).components()
    )
    assert [row.n_shingles for row in actual] == [
        len(shingles) for shingles in shingle_sets
    ]
    assert [row.component_id for row in actual] == find_connected_components(
        len(shingle_sets), find_similar_pairs(shingle_sets, Fraction(3, 4))
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(3, 4)), (2, Fraction(3, 5))]
)
def test_links_between_distinct_documents_match_brute_force(
    spark, texts, width, threshold
):
    shingle_sets = [shingle_set(text, width) for text in texts]
    index = PrefixIndex.of(make_corpus_df(spark, texts), width, float(threshold))
    duplicates = {
        doc_id: shingle_sets.index(s)
        for doc_id, s in enumerate(shingle_sets)
        if s and shingle_sets.index(s) < doc_id
    }
    links = [
        (*pair, score)
        for pair, score in find_similar_pairs(shingle_sets, threshold).items()
        if duplicates.keys().isdisjoint(pair)
    ]
    assert dict(index.copies.collect()) == duplicates
    assert sorted(map(tuple, index.links().collect())) == links


def test_link_counts_match_brute_force(spark, texts):
    degrees = Counter(
        node
        for pair in find_similar_pairs(
            [shingle_set(text) for text in texts], Fraction(3, 4)
        )
        for node in pair
    )
    docs_df = make_corpus_df(
        spark, [*texts, *texts[:20], texts[0]], [*range(len(texts)), *range(20), None]
    )
    assert collect_sorted_by_id(PrefixIndex.of(docs_df).link_counts()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
    ]


def test_large_component_requires_few_pair_verifications(spark, monkeypatch, tmp_path):
    rng = random.Random(3)
    original = " ".join(generate_words(rng, 150))
    near_duplicates_df = make_corpus_df(
        spark, [mutate_words(rng, original, 1) for _ in range(1500)]
    )
    near_duplicates_df.write.parquet(str(tmp_path / "documents.parquet"))
    verified_counts = []
    original_verify = PrefixIndex._verify

    def verify_spy(index, pairs):
        verified_df = original_verify(index, pairs)
        verified_counts.append(verified_df.count())
        return verified_df

    monkeypatch.setattr(PrefixIndex, "_verify", verify_spy)
    assert {
        row.component_id
        for row in near_duplicate_components(spark, str(tmp_path)).collect()
    } == {0}
    assert sum(verified_counts) < 3000


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.integers(0, 80)),
    st.sets(st.integers(0, 80), max_size=12),
    st.integers(0, 3),
)
def test_suffix_filter_has_no_false_negatives(missing, toggled, n_unshared):
    left = set(range(82)) - missing
    right = left ^ toggled
    similarity = len(left & right) / (len(left | right) + n_unshared)
    total_size = len(left) + len(right) + n_unshared
    actual = jaccard_if_similar(
        np.array(sorted(left)), np.array(sorted(right)), total_size, Fraction(3, 4)
    )
    assert actual == (similarity if similarity >= 0.75 else None)


def test_chain_across_partitions_resolves_to_single_root(spark, tight_limits):
    nodes = random.Random(4).sample(range(-50, 250), 300)
    edges_df = local_table(
        spark,
        [*pairwise(nodes), (900, 901), (901, 900), (7000, 7000)],
        "a bigint, b bigint",
    )
    with changed_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        actual = sorted(map(tuple, connected_components(edges_df).collect()))
    assert actual == [*((node, -50) for node in range(-49, 250)), (901, 900)]


def test_only_result_remains_in_scratch_dir(spark):
    docs_df = materialise(make_corpus_df(spark, ["a b", "a b"]), "given")
    scratch_dir = Path(urlsplit(docs_df.inputFiles()[0]).path).parents[1]
    paths_before = set(scratch_dir.iterdir())
    groups_df = group_near_duplicates(docs_df)
    assert len(set(scratch_dir.iterdir()) ^ paths_before) == 1 and collect_sorted_by_id(
        groups_df
    ) == [(0, 1, 0), (1, 1, 0)]


def test_deduplication_keeps_one_row_per_component(spark):
    texts = [
        "a b c",
        "A  b c",
        "a b c",
        "other words",
        "other words",
        None,
        "",
        "no id",
    ]
    docs_df = with_extra_columns(
        make_corpus_df(spark, texts, [5, 2, 2, 7, 7, 8, 9, None]), "component_id"
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.where("text IS DISTINCT FROM 'A  b c'")
    )
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        2,
        7,
        8,
        9,
        None,
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_table_and_blank_texts(spark, texts):
    index = PrefixIndex.of(make_corpus_df(spark, texts))
    assert collect_sorted_by_id(index.components()) == [
        (doc_id, 0, doc_id) for doc_id in range(len(texts))
    ]
    assert collect_sorted_by_id(index.link_counts()) == [
        (doc_id, 0) for doc_id in range(len(texts))
    ]
