"""Test that entities match reference regexes, and that terms are masked if and only if they disclose an entity.

All names, addresses and numbers in these tests are fictitious.
"""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import length, lit

from kinetrace.llm.jaccard_join import drop_near_duplicates
from kinetrace.llm.sanitisation import sanitise, sanitise_text_column
from kinetrace.session import MAX_BROADCAST_ROWS, changed_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus_df,
    generate_words,
    with_extra_columns,
)
from tests.support import get_physical_plan


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = (
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(
            pattern, text if text and re.search("[0-9@]", text) else ""
        )
        if is_valid(match.group())
    ]


def reference_proper_nouns(texts):
    """Return the terms that more entity-containing texts capitalise than write in lower case.

    Positions where capitalisation is uninformative are ignored.
    """
    votes = Counter()
    for text in filter(plain_spans, texts):
        entity_positions = {
            pos for _, start, end in plain_spans(text) for pos in range(start, end)
        }
        masked_text = "".join(
            "#" if pos in entity_positions else char for pos, char in enumerate(text)
        )
        sentences = re.split(r"[.!?]\s|\n", masked_text)
        for word in {
            word
            for sentence in sentences
            for word in re.findall("[A-Za-z]+", sentence)["#" not in sentence :]
        }:
            votes[word.lower()] += word.istitle() - word.islower()
    return set(+votes)


def reference_term_spans(texts, max_disclosure, names_only):
    """Map each distinct text to the (start, end, replacement) of its risky terms by counting all term-entity pairs."""
    terms = {text: set(re.findall("[a-z]+", text.lower())) for text in texts}
    forms = {
        text: doc_terms | {f"{term[:3]}…" for term in doc_terms}
        for text, doc_terms in terms.items()
    }
    entities = {
        text: {text[start:end] for _, start, end in plain_spans(text)} for text in texts
    }
    candidate_terms = (
        reference_proper_nouns(terms) if names_only else set().union(*terms.values())
    )

    def discloses(form, entity):
        with_form = {text for text in terms if form in forms[text]}
        with_entity = {text for text in terms if entity in entities[text]}
        conditional_prob = (len(with_form & with_entity) + 0.25) / (
            len(with_form) + 0.5
        )
        return (
            1 + math.log(conditional_prob) / math.log(len(terms) / len(with_entity))
            > max_disclosure
        )

    def find_spans(text):
        risky_forms = {
            form
            for form in forms[text]
            if any(discloses(form, entity) for entity in entities[text])
        }
        return [
            (
                *match.span(),
                (
                    "[REDACTED]"
                    if f"{match[0][:3]}…" in risky_forms
                    else f"{match[0][:3]}…"
                ),
            )
            for match in re.finditer("[a-z]+", text.lower())
            if match[0] in risky_forms & candidate_terms
            and not any(
                start <= match.start() < end for _, start, end in plain_spans(text)
            )
        ]

    return {text: find_spans(text) for text in terms}


def make_distinct_texts(text, count):
    """Return distinct texts with the same terms, since exact duplicates are counted only once."""
    return [f"{text} #{i}" for i in range(count)]


def test_entities_match_reference_patterns(spark):
    rng = random.Random(7)
    parts = [
        *" .-+@_(\né😀a1",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "256",
        "007",
        "b@c.d",
        "+1 (555) 010-9999",
        "1.2.",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=12)) for _ in range(400)),
    ]
    texts.append(" 😀 ".join(texts[-400:]))
    result = sanitise(
        with_extra_columns(make_corpus_df(spark, texts), "spans", "entities"),
        max_disclosure=1.0,
    )
    for text, row in zip(texts, collect_sorted_by_id(result), strict=True):
        spans = plain_spans(text)
        assert sorted(
            (span.kind, span.start, span.end) for span in row.spans
        ) == sorted(spans)
        entity_positions = {pos for _, start, end in spans for pos in range(start, end)}
        remaining_text = text and "".join(
            char for pos, char in enumerate(text) if pos not in entity_positions
        )
        assert (
            row.sanitised_text and re.sub(r"\[[A-Z]+\]", "", row.sanitised_text)
        ) == remaining_text
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_risky_terms_are_generalised_or_redacted(spark):
    filler = "and so on " * 20
    texts = [
        f"Write to Zyxwell of Marlowton at zed@example.org {filler} says ZYXWELL",
        "ZED@example.org is the mail of Zyxwell, Marlowton",
        "Only once is Quibble near solo@example.org",
        *make_distinct_texts(
            f"Write to the market only once at noon, the mail says it is near out of date {filler}",
            20,
        ),
    ]
    actual = [
        row.sanitised_text
        for row in collect_sorted_by_id(sanitise(make_corpus_df(spark, texts)))
    ]
    assert actual == [
        f"Write to [REDACTED] of mar… at [EMAIL] {filler} says [REDACTED]",
        "[EMAIL] is the mail of [REDACTED], mar…",
        "Only once is [REDACTED] near [EMAIL]",
        *texts[3:],
    ]


@pytest.mark.parametrize(
    ("names_only", "broadcast_rows"), [(True, 100_000), (False, 3)]
)
def test_term_spans_match_reference(spark, monkeypatch, names_only, broadcast_rows):
    monkeypatch.setattr("kinetrace.llm.disclosure._ENTITIES_PER_TILE", 1)
    rng = random.Random(8)
    names = ("Zyx", "Zyby", "Zyion", "Karx", "Karby", "Karion")
    people = [(name, f"10.0.0.{i}") for i, name in enumerate(names)]

    def generate_sentence():
        name, address = rng.choice(people)
        words = [
            *generate_words(rng, 6),
            *rng.choice([[]] * 12 + [[name], [address], *[[name, address]] * 2]),
        ]
        first, *rest = rng.sample(words, len(words))
        return " ".join([first.title(), *rest])

    texts = [
        ". ".join(generate_sentence() for _ in range(3)) + " 10.9.9.9" * (i == 5)
        for i in range(60)
    ]
    texts += texts[:25] + texts[:5]
    expected = reference_term_spans(texts, 0.7, names_only)
    with changed_settings(spark, {MAX_BROADCAST_ROWS: broadcast_rows}):
        rows = collect_sorted_by_id(
            sanitise(make_corpus_df(spark, texts), 0.7, names_only=names_only)
        )
    term_spans = [
        [
            (span.start, span.end, span.replacement)
            for span in row.spans
            if span.kind == "term"
        ]
        for row in rows
    ]
    assert term_spans == [expected[text] for text in texts]
    assert {"[REDACTED]", "kar…"} <= {
        replacement for doc_spans in term_spans for *_, replacement in doc_spans
    }


def test_rare_words_are_kept_unless_proper_nouns(spark):
    text = (
        "Quinces ripen late. Ask Dr. Zyxwell about medlars.\nWrite to solo@example.org"
    )
    [row, *_] = collect_sorted_by_id(
        sanitise(
            make_corpus_df(
                spark, [text, *make_distinct_texts("Ask dr. who or write", 20)]
            )
        )
    )
    assert (
        row.sanitised_text
        == "Quinces ripen late. Ask Dr. [REDACTED] about medlars.\nWrite to [EMAIL]"
    )


def test_threshold_is_fraction_of_entity_information_content(spark):
    # The address occurs in 2 of 32 texts (4 bits). The name occurs in 4 texts, so it discloses 3 of those bits.
    other_texts = [
        *make_distinct_texts("Vexa alone", 2),
        *make_distinct_texts("other", 28),
    ]
    docs = make_corpus_df(
        spark,
        [*make_distinct_texts("Vexa 10.1.2.3", 2), *other_texts],
        [1, 1, *[None] * 30],
    )
    for threshold, expected in ((0.74, "[REDACTED] [IP]"), (0.76, "Vexa [IP]")):
        result = sanitise(
            docs, threshold, generalise=lambda term: lit(None).cast("string")
        )
        assert sorted(row.sanitised_text for row in result.collect()) == sorted(
            [*make_distinct_texts(expected, 2), *other_texts]
        )


def test_name_with_unique_address_is_masked_after_deduplication(spark):
    texts = [
        *["Write to Quibble at solo@example.org"] * 2,
        *(f"Write to us at gate {n}" for n in range(20)),
    ]
    rows = collect_sorted_by_id(
        sanitise_text_column(drop_near_duplicates(make_corpus_df(spark, texts)), {})
    )
    assert [row.text for row in rows] == ["Write to [REDACTED] at [EMAIL]", *texts[2:]]


def test_name_is_masked_regardless_of_distance_from_address(spark):
    body = "and so on " * 500
    other_texts = make_distinct_texts(f"Dear reader, {body} example org", 20)
    rows = collect_sorted_by_id(
        sanitise(
            make_corpus_df(
                spark,
                [
                    *make_distinct_texts(f"Dear Zyxwell, {body} zed@example.org", 2),
                    *other_texts,
                ],
            )
        )
    )
    assert [row.sanitised_text for row in rows] == [
        *make_distinct_texts(f"Dear [REDACTED], {body} [EMAIL]", 2),
        *other_texts,
    ]


def test_masks_name_but_keeps_other_rare_words_in_duplicate_texts(spark):
    other_texts = [
        *make_distinct_texts("he sells quinces", 3),
        *make_distinct_texts("he sells", 3000),
    ]
    rows = collect_sorted_by_id(
        sanitise(
            make_corpus_df(
                spark, [*["Vexa sells quinces 10.1.2.3"] * 600, *other_texts]
            )
        )
    )
    assert [row.sanitised_text for row in rows] == [
        *["[REDACTED] sells quinces [IP]"] * 600,
        *other_texts,
    ]


def test_handles_long_character_runs_and_many_entities(spark):
    many_emails = " ".join(f"é user{i}@example.org" for i in range(20_000))
    texts = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
        "+1" + " " * 200_000,
        many_emails,
    ]
    rows = collect_sorted_by_id(sanitise(make_corpus_df(spark, texts)))
    assert [len(row.spans) for row in rows] == [0, 0, 1, 0, 20_000]
    assert rows[-1].sanitised_text == " ".join(["é [EMAIL]"] * 20_000)


def test_masks_every_name_in_large_duplicated_contact_list(spark):
    names = ["".join(letters) for letters in product("bcdfghjklm", repeat=4)]
    contact_list = "\n".join(f"{name.title()}: {name}@example.org" for name in names)
    first, second, *_ = collect_sorted_by_id(
        sanitise(
            make_corpus_df(
                spark,
                [contact_list, contact_list, *make_distinct_texts("example org", 8)],
            )
        )
    )
    assert (
        first.sanitised_text
        == second.sanitised_text
        == "\n".join(["[REDACTED]: [EMAIL]"] * len(names))
    )
    assert len(first.spans) == 2 * len(names)


def test_sanitise_text_column_preserves_schema(spark):
    docs = with_extra_columns(
        make_corpus_df(spark, ["at 10.1.2.3", "plain", None]).withColumn(
            "size", lit(-1)
        ),
        "spans",
    )
    result = sanitise_text_column(docs, {"size": length})
    assert result.dtypes == docs.dtypes
    actual = [tuple(row)[1:4] for row in collect_sorted_by_id(result)]
    assert actual == [("at [IP]", 7, "mine"), ("plain", -1, "mine"), (None, -1, "mine")]


def test_handles_empty_input(spark):
    assert sanitise(make_corpus_df(spark, [])).collect() == []
