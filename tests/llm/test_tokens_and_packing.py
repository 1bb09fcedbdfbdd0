"""Test token counts and pieces against the tokenizer library, and packing for token loss, duplication and overflow."""

import json
import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinetrace.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    packing_layout,
)
from kinetrace.llm.token_counts import (
    count_after_merges,
    count_tokens,
    load_tokenizer,
    resolve_tokenizer_path,
)
from kinetrace.llm.token_pieces import tokenize_into_pieces
from kinetrace.operators.frames import local_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_corpus_df,
    generate_prose,
    with_extra_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    alphabet = [*" \n\t\xa0\u3000'.-aAsé1٣😀\u0301", "'ll", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(generate_prose(rng, 300, language) for language in SYLLABLES),
    ]


@pytest.fixture(scope="module")
def byte_model():
    tokenizer = load_tokenizer(resolve_tokenizer_path(BYTE_BPE))
    merges = json.loads(tokenizer.to_str())["model"]["merges"]
    return tokenizer.model, {tuple(pair): rank for rank, pair in enumerate(merges)}


def reference_token_ids(tokenizer_name, texts):
    tokenizer = load_tokenizer(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_sequence_lengths(rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = []
    for _, pieces in groupby(
        sorted(rows, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        sequence_lengths.append(0)
        for piece in pieces:
            assert piece.offset == sequence_lengths[-1]
            sequence_lengths[-1] += piece.length
    return sequence_lengths


@settings(deadline=None, database=None)
@given(piece=st.text("aeinrst=-0", min_size=1, max_size=60))
def test_heap_based_bpe_merging_matches_library(byte_model, piece):
    model, ranks = byte_model
    assert count_after_merges(piece, ranks) == len(model.tokenize(piece))


def test_count_tokens_matches_library_and_preserves_other_columns(spark, texts):
    rows = collect_sorted_by_id(
        count_tokens(
            with_extra_columns(make_corpus_df(spark, texts), "n_tokens"),
            resolve_tokenizer_path(BYTE_BPE),
        )
    )
    assert [row.n_tokens for row in rows] == [
        len(ids) for ids in reference_token_ids(BYTE_BPE, texts)
    ]
    assert {row["a.b"] for row in rows} == {"mine"}


def test_count_tokens_includes_duplicate_rows_and_null_ids(spark):
    docs = make_corpus_df(
        spark, ["same text", "same text", None, "same text"], [1, 1, 2, None]
    )
    assert [
        row.n_tokens
        for row in collect_sorted_by_id(
            count_tokens(docs, resolve_tokenizer_path(BYTE_BPE))
        )
    ] == [2, 2, 0, 2]


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_corpus_df(spark, ["a"]), resolve_tokenizer_path(WORD_BPE))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_documents_round_trip_through_packed_sequences(spark, texts, name):
    packed = pack_pieces(
        tokenize_into_pieces(
            make_corpus_df(spark, texts), resolve_tokenizer_path(name), 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    restored = [[] for _ in texts]
    for row in sorted(packed.collect()):
        assert row.start == 64 * row.piece == len(restored[row.doc_id])
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == [[*ids, 0] for ids in reference_token_ids(name, texts)]
    assert max(map(len, sequences.values())) == 64


def test_packing_layout_includes_duplicate_rows_and_null_ids(spark):
    docs = with_extra_columns(
        make_corpus_df(spark, ["same text", "same text", None], [1, 1, None]),
        "length",
        "offset",
    )
    rows = collect_sorted_by_id(packing_layout(docs))
    expected = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids(WORD_BPE, ["same text", "same text", None])
    ]
    assert [row.ids_crc32 for row in rows] == [zlib.crc32(ids) for ids in expected]
    assert get_sequence_lengths(rows) == [7]


def test_best_fit_selects_fullest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([2, 6, 7, 3, 2]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([1, 1, 2, 2, 1], [6, 0, 0, 7, 8])


def test_multilevel_packing_with_small_groups_approaches_lower_bound(spark):
    lengths = np.clip(
        np.random.default_rng(0).lognormal(3.5, 1, 3000).astype(int), 1, 200
    ).tolist()
    pieces = with_extra_columns(
        local_table(spark, zip(lengths), "length bigint"),
        "fill",
        "group",
        "sequence_id",
    )
    rows = pack_pieces(pieces, 200, group_rows=100).collect()
    sequence_lengths = get_sequence_lengths(rows)
    assert sorted(row.length for row in rows) == sorted(lengths)
    single_level_bin_count = sum(
        len(set(best_fit_decreasing(group, 200)[0]))
        for group in np.split(np.array(lengths), 30)
    )
    assert (
        max(sequence_lengths) <= 200
        and len(sequence_lengths) <= 1.01 * sum(lengths) / 200 < single_level_bin_count
    )


def test_packing_terminates_when_no_pieces_fit_together(spark):
    rows = pack_pieces(
        local_table(spark, [(6,)] * 200, "length bigint"), 10, group_rows=20
    ).collect()
    assert get_sequence_lengths(rows) == [6] * 200


def test_packing_stops_when_level_gain_is_below_min_gain(spark):
    lengths = [70] * 400 + [45] * 30
    pieces = local_table(spark, zip(lengths), "length bigint")
    early_stopped, converged = (
        pack_pieces(pieces, 100, group_rows=20, min_gain=gain) for gain in (0.1, 0)
    )
    level_dirs = {
        file.rpartition("/")[0]
        for file in early_stopped.inputFiles()
        if "packing-level" in file
    }
    sequence_lengths = get_sequence_lengths(early_stopped.collect())
    assert (
        len(level_dirs) == 1
        and sum(sequence_lengths) == sum(lengths)
        and max(sequence_lengths) <= 100
    )
    assert (
        len(get_sequence_lengths(converged.collect()))
        <= len(sequence_lengths)
        < len(lengths)
    )


def test_piece_longer_than_sequence_raises(spark):
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(local_table(spark, [(11,)], "length bigint"), 10)


def test_handles_empty_input(spark):
    assert (
        count_tokens(
            make_corpus_df(spark, []), resolve_tokenizer_path(BYTE_BPE)
        ).collect()
        == []
    )
    assert packing_layout(make_corpus_df(spark, [])).collect() == []
