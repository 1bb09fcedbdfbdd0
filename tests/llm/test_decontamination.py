"""Test benchmark overlap detection against a brute-force sliding-window search."""

import random
import re

import pytest

from kinetrace.llm.decontamination import drop_contaminated, find_benchmark_overlap
from kinetrace.operators.frames import local_table
from kinetrace.session import changed_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    mutate_words,
    make_corpus_df,
    generate_prose,
    generate_words,
    lower_ascii,
    with_extra_columns,
)
from tests.support import get_physical_plan


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_sliding_window_matches(text, items, max_mismatches=0):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(words_of, items)):
        for window in (
            item[start : start + 10] for start in range(max(len(item) - 9, bool(item)))
        ):
            allowed_mismatches = min(max_mismatches, max(len(window) // 3 - 1, 0))
            for start in range(
                len(words) - len(window) + 1 if not set(window).isdisjoint(words) else 0
            ):
                if (
                    sum(
                        word != words[start + offset]
                        for offset, word in enumerate(window)
                    )
                    <= allowed_mismatches
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(str(item_id))
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


def make_benchmark_df(spark, items):
    return local_table(
        spark, [*enumerate(items), (None, "one")], "item_id bigint, text string"
    )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(5)
    items = [" ".join(generate_words(rng, rng.randint(8, 30))) for _ in range(12)]
    items += [items[0], None, "", "?!", "Straße", "two THREE", "É ñ é", "ab " * 12]
    texts = [*EDGE_CASE_TEXTS, "é ñ é", "x É-ñ_é", *items[:3]]
    for item in items[:12]:
        excerpt = item.split()[rng.randint(0, 3) :][: rng.randint(9, 14)]
        texts.append(
            f"{generate_prose(rng, 30)} {', '.join(excerpt).upper()} {generate_prose(rng, 5)} {item}"
        )
        texts += [" ".join(excerpt), mutate_words(rng, item, 1)]
    return texts, items


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"broadcast_bytes": 5000, "max_scans": 100},
        {"max_mismatches": 1},
        {"max_mismatches": 1, "max_scans": 0},
    ],
)
def test_overlap_matches_brute_force(spark, planted, options):
    texts, items = planted
    docs_df = with_extra_columns(
        make_corpus_df(spark, texts), "words", "position", "n_words"
    )
    overlap_df = find_benchmark_overlap(
        docs_df,
        with_extra_columns(make_benchmark_df(spark, items), "window"),
        **options,
    )
    expected = [
        find_sliding_window_matches(text, items, options.get("max_mismatches", 0))
        for text in texts
    ]
    assert [tuple(row)[1:] for row in collect_sorted_by_id(overlap_df)] == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(overlap_df)
    )


def test_benchmark_too_large_to_broadcast(spark, planted):
    texts, items = planted
    docs_df = make_corpus_df(spark, texts * 2, [*range(len(texts) - 1), None] * 2)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        overlap_df = find_benchmark_overlap(
            docs_df, make_benchmark_df(spark, items), broadcast_bytes=100
        )
        assert [tuple(row)[1:] for row in collect_sorted_by_id(overlap_df)] == [
            find_sliding_window_matches(text, items) for text in texts
        ]
        assert not re.search(
            "Broadcast|Python|Cartesian", get_physical_plan(overlap_df)
        )


@pytest.mark.parametrize("max_scans", [0, 1])
def test_detects_overlap_at_end_of_long_document(spark, max_scans):
    item = "the quick brown fox jumps over the lazy dog again"
    docs_df = make_corpus_df(
        spark, [" ".join(generate_words(random.Random(6), 400_000)) + f" {item}"]
    )
    [row] = find_benchmark_overlap(
        docs_df, make_benchmark_df(spark, [item]), max_scans=max_scans
    ).collect()
    assert row.hit_words == list(range(400_000, 400_010))


def test_duplicate_rows_and_null_ids(spark, tight_limits):
    docs_df = make_corpus_df(
        spark,
        ["a leak", "a leak", "clean", None, *["leak"] * 4],
        [1, 1, 2, None, 3, 4, 5, 6],
    )
    benchmark_df = make_benchmark_df(spark, ["leak"])
    assert [
        row.n_words
        for row in collect_sorted_by_id(find_benchmark_overlap(docs_df, benchmark_df))
    ] == [2, 1, 1, 1, 1, 1, 0]
    assert collect_sorted_by_id(drop_contaminated(docs_df, benchmark_df)) == [
        (2, "clean"),
        (None, None),
    ]


def test_empty_tables(spark):
    assert (
        find_benchmark_overlap(
            make_corpus_df(spark, []), make_benchmark_df(spark, ["a"])
        ).collect()
        == []
    )
    assert find_benchmark_overlap(
        make_corpus_df(spark, ["a b"]), make_benchmark_df(spark, [])
    ).collect() == [(0, 2, [], [])]
