"""Test anchored, memoised token alignment against a byte-range comparison of full-text tokenisations."""

import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from kinetrace.llm.token_alignment import (
    Aligner,
    align_tokens,
    count_links,
    document_alignments,
    score_links,
)
from kinetrace.llm.token_counts import resolve_tokenizer_path
from kinetrace.llm.vocabularies import load_vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_corpus_df,
    generate_prose,
    with_extra_columns,
)
from tests.support import get_physical_plan

TOKENIZER_PATHS = resolve_tokenizer_path("byte_bpe_50k.json"), resolve_tokenizer_path(
    "piece_bpe_32k.model"
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\u2003\u3000\x85'.é日😀▁",
    "  ",
    "'s",
    "the",
    "12",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


@cache
def shared_aligner():
    return Aligner(*map(load_vocabulary, TOKENIZER_PATHS))


def plain_groups(text):
    """Return (A ids, B ids, end byte offset) for each group, using the tokenizer libraries on the full text."""
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in b_tokenizer.id_to_piece(b_ids)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    a_ends, b_ends = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in (a_encoding.tokens, b_bytes)
    )
    a_ids = a_encoding.ids
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]], end)
        for start, end in pairwise(sorted(a_ends.keys() & b_ends.keys()))
    ]


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
    )


def reference_report(texts):
    groups = list(map(plain_groups, texts))
    links = [
        [(a_ids[-1], b_ids[-1]) for a_ids, b_ids, _ in doc_groups]
        for doc_groups in groups
    ]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    return [
        (
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            len(doc_links),
            sum(counts[link] == max_counts[link[1]] for link in doc_links),
            sum(counts[link] for link in doc_links),
            (
                hashlib.sha256(written(doc_groups).encode()).hexdigest()
                if doc_groups
                else ""
            ),
        )
        for doc_groups, doc_links in zip(groups, links)
    ]


def test_alignment_columns_match_reference(spark):
    rng = random.Random(21)
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ mark",
        " led",
        *(generate_prose(rng, 200, language) for language in SYLLABLES),
    ]
    result = align_tokens(
        with_extra_columns(make_corpus_df(spark, texts), "groups", "n_a").coalesce(1),
        *TOKENIZER_PATHS,
    )
    for text, row in zip(texts, collect_sorted_by_id(result), strict=True):
        groups = plain_groups(text)
        assert (row.groups, row.n_groups, row.byte_ends) == (
            written(groups),
            len(groups),
            [end for *_, end in groups],
        )
        for side, name in enumerate("ab"):
            runs = [group[side] for group in groups]
            assert row[f"{name}_ids"] == [token for run in runs for token in run]
            assert row[f"{name}_ends"] == list(accumulate(map(len, runs)))
            assert (row[f"{name}_linked"], row[f"n_{name}"]) == (
                [run[-1] for run in runs],
                sum(map(len, runs)),
            )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_anchoring_and_memoisation_preserve_groups(texts):
    aligner = shared_aligner()
    actual = aligner.align(pa.array(texts)).written(aligner.numerals)
    assert actual.to_pylist() == [written(plain_groups(text)) for text in texts]


def test_window_alignments_are_cached_and_cache_is_bounded(monkeypatch):
    aligner = Aligner(*shared_aligner().vocabularies)
    results = []
    original_align = Aligner._align_windows
    monkeypatch.setattr(
        Aligner,
        "_align_windows",
        lambda *args: results.append(original_align(*args)) or results[-1],
    )
    monkeypatch.setattr("kinetrace.llm.token_alignment.MEMO_WINDOWS", 3)
    for text in ("red green red green", "green red", "blue pink grey red", "grey"):
        aligner.align(pa.array([text]))
    assert list(map(len, results)) == [2, 3, 1] and len(aligner.memo) == 3


def test_normalising_tokenizer_aligns_only_unchanged_texts(tmp_path):
    lowercase_tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    lowercase_tokenizer.normalizer = normalizers.Lowercase()
    lowercase_tokenizer.save(str(tmp_path / "folding.json"))
    aligner = Aligner(
        load_vocabulary(str(tmp_path / "folding.json")),
        shared_aligner().vocabularies[1],
    )
    actual = aligner.align(pa.array(["Changed", "left alone"])).written(
        aligner.numerals
    )
    assert actual.to_pylist() == ["", written(plain_groups("left alone"))]
    with pytest.raises(ValueError, match="not a byte-level"):
        load_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_document_alignments_match_reference(spark, supplied):
    texts = (
        pd.read_parquet(supplied / "sf0.001" / "documents.parquet")
        .sort_values("doc_id")
        .text
    )
    rows = collect_sorted_by_id(document_alignments(spark, str(supplied / "sf0.001")))
    assert [tuple(row)[1:] for row in rows] == reference_report(texts)


def test_duplicate_rows_are_counted_and_unseen_pairs_score_zero(spark):
    texts = ["so so", "so so", "so far", None]
    aligned = align_tokens(
        make_corpus_df(spark, texts, [1, 1, 2, None]),
        *TOKENIZER_PATHS,
        ["a_linked", "b_linked"],
    )
    scored = score_links(aligned, count_links(aligned))
    assert [tuple(row)[3:] for row in collect_sorted_by_id(scored)] == [
        report[3:6] for report in reference_report(texts)
    ]
    assert "Join" not in get_physical_plan(scored)
    empty_aligned = align_tokens(make_corpus_df(spark, []), *TOKENIZER_PATHS)
    assert [
        row.count_sum
        for row in score_links(aligned, count_links(empty_aligned)).collect()
    ] == [0] * 4
    assert score_links(empty_aligned, count_links(aligned)).collect() == []
