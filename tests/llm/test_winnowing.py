"""Check fingerprints against a brute-force reference (rehash each k-gram, scan each window) and winnowing guarantees."""

import random
import re
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col

from kinetrace.llm.winnowing import (
    CHARACTER_PATTERN,
    FIVE_WORD_SCHEME,
    WinnowingScheme,
    format_fingerprint,
    compare_texts,
    fingerprint_documents,
    find_kgram_origins,
)
from kinetrace.operators.frames import local_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_corpus_df,
    generate_prose,
    with_extra_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def reference_fingerprint(text, scheme=FIVE_WORD_SCHEME):
    def hash_kgram(kgram):
        bits = reduce(lambda acc, x: (acc << 1 | acc >> 63) % 2**64 ^ x, kgram, 0)
        return bits - (bits >> 63 << 64)

    tokens = re.findall(scheme.symbol, (text or "").lower(), re.ASCII)
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    hashes = [
        hash_kgram(token_hashes[i : i + scheme.gram])
        for i in range(max(len(tokens) - scheme.gram + 1, bool(tokens)))
    ]
    positions = range(len(hashes))
    windows = (
        positions[i : i + scheme.window]
        for i in range(max(len(hashes) - scheme.window + 1, bool(tokens)))
    )
    selected_positions = {
        min(window, key=lambda i: (hashes[i] >> 32, -i)) for window in windows
    }
    return [(i, hashes[i]) for i in sorted(selected_positions)]


def reference_jaccard(left, right):
    left, right = (
        {value for _, value in reference_fingerprint(text)} for text in (left, right)
    )
    return len(left & right) / len(left | right) if left | right else 1.0


@pytest.mark.parametrize(
    "scheme",
    [
        FIVE_WORD_SCHEME,
        WinnowingScheme(1, 1),
        WinnowingScheme(30, 4, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_match_brute_force(spark, scheme):
    rng = random.Random(23)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_prose(rng, count, rng.choice([*SYLLABLES]))
            for count in (*range(60), 3000)
        ),
    ]
    result_df = fingerprint_documents(
        with_extra_columns(make_corpus_df(spark, texts), "fingerprint", "hash"), scheme
    )
    rows = collect_sorted_by_id(result_df)
    assert [list(map(tuple, row.fingerprint)) for row in rows] == [
        reference_fingerprint(text, scheme) for text in texts
    ]
    assert rows[0]["hash"] == "mine" and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(result_df)
    )


def test_hash_ties_select_rightmost_position(spark):
    [row] = fingerprint_documents(
        make_corpus_df(spark, ["la " * 8]), WinnowingScheme(2, 4)
    ).collect()
    assert [entry.position for entry in row.fingerprint] == [3, 4, 5, 6]


def test_locates_passages_at_guarantee_threshold_but_not_below_kgram_size(spark):
    rng = random.Random(24)
    source_words = [f"s{i}" for i in range(4000)]
    lengths = [FIVE_WORD_SCHEME.gram - 1, FIVE_WORD_SCHEME.guarantee] * 100
    passages = [(rng.randrange(30), 20 * i, length) for i, length in enumerate(lengths)]
    texts = [
        " ".join(
            [
                *(f"b{i}-{n}" for n in range(offset)),
                *source_words[origin : origin + length],
                f"end{i} " * 9,
            ]
        ).upper()
        for i, (offset, origin, length) in enumerate(passages)
    ]
    docs_df = make_corpus_df(
        spark, [" ".join(source_words), *texts, texts[1]], [-1, *range(200), None]
    )
    matches = collect_sorted_rows(find_kgram_origins(fingerprint_documents(docs_df)))
    assert {doc_id for doc_id, *_ in matches} == set(range(1, 200, 2))
    for doc_id, position, origin_id, origin_position in matches:
        offset, origin, _ = passages[doc_id]
        assert (origin_id, origin_position - origin) == (-1, position - offset)


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    rng = random.Random(25)
    text = generate_prose(rng, 400)
    other_text = generate_prose(rng, 400)
    pairs = [
        (text, text.upper().replace(" ", "\n ")),
        (text, other_text),
        (text, text[:1500] + other_text),
        (None, " "),
        (text, None),
    ]
    docs_df = local_table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id long, text string, draft string",
    )
    rows = collect_sorted_by_id(
        compare_texts(docs_df, {"draft": col("draft")}).withColumn(
            "written", format_fingerprint(col("fingerprint"))
        )
    )
    assert [row.near_draft for row in rows] == [
        1,
        0,
        reference_jaccard(*pairs[2]),
        1,
        0,
    ]
    assert rows[0].written == ",".join(
        f"{position}:{value % 2**64:X}"
        for position, value in reference_fingerprint(text)
    )


def test_handles_empty_corpus_and_rejects_invalid_kgram_size(spark):
    assert (
        find_kgram_origins(fingerprint_documents(make_corpus_df(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="gram"):
        WinnowingScheme(gram=64)
