"""Test that licences are detected anywhere in a document and size pruning drops no matching template."""

import random
import textwrap
from itertools import combinations, pairwise, product

import pytest

from kinetrace.llm import licenses
from kinetrace.llm.license_templates import build_standard_templates
from kinetrace.llm.licenses import (
    TemplateIndex,
    document_licenses,
    extract_normalised_words,
    scan_licenses,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    mutate_words,
    make_corpus_df,
    generate_prose,
    generate_words,
    with_extra_columns,
)


def dice_coefficient(left, right):
    left, right = (
        set(pairwise(extract_normalised_words(text))) for text in (left, right)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def test_detects_every_template_in_wrapped_comment(spark):
    rng = random.Random(15)
    templates = build_standard_templates()
    comments = [
        textwrap.indent(textwrap.fill(" ".join(text.split()), 72), " * ")
        for _, text in templates
    ]
    texts = [
        f"{generate_prose(rng, 300)}\n{comment}\n{generate_prose(rng, 20)}"
        for comment in comments
    ]
    for (name, template), text, row in zip(
        templates,
        texts,
        collect_sorted_by_id(scan_licenses(make_corpus_df(spark, texts))),
        strict=True,
    ):
        [match] = row.license_matches
        assert (match.license, match.dice) == (name, 1.0)
        assert extract_normalised_words(
            text[match.start : match.end]
        ) == extract_normalised_words(template)


def test_size_pruning_has_no_false_negatives():
    rng = random.Random(16)
    templates = build_standard_templates()
    index = TemplateIndex(templates, 0.6)
    for _, template in templates[::3]:
        words = extract_normalised_words(template)
        excerpt = mutate_words(
            rng, " ".join(words[: max(2, int(len(words) * rng.uniform(0.4, 1)))]), 1
        )
        scores = [dice_coefficient(excerpt, text) for _, text in templates]
        matches = index.scan(excerpt)
        assert bool(matches) == (max(scores) >= 0.6)
        assert all(
            (match.license, match.dice) in zip((name for name, _ in templates), scores)
            for match in matches
        )


def generate_licence_lines(rng, n_lines):
    """Generate the lines of a synthetic licence."""
    return [" ".join(generate_words(rng, 8)) + "\n" for _ in range(n_lines)]


@pytest.mark.parametrize("stretch_units", [1, 3, 64])
def test_early_acceptance_matches_exhaustive_ranking(monkeypatch, stretch_units):
    monkeypatch.setattr(licenses, "_STRETCH_UNITS", stretch_units)
    rng = random.Random(17)
    for _ in range(30):
        clauses = generate_licence_lines(rng, 14)
        templates = [
            (f"L{offset}", "".join(clauses[offset : offset + rng.randint(1, 8)]))
            for offset in range(0, 12, 2)
        ]
        lines = [
            line
            for _, text in rng.sample(templates[::2], 2)
            for line in text.splitlines(True)
        ]
        lines = [
            mutate_words(rng, line.strip(), rng.random() < 0.3) + "\n" for line in lines
        ]
        text, line_offsets = "".join(lines), [
            len("".join(lines[:count])) for count in range(len(lines) + 1)
        ]
        candidates, expected = [], []
        for (start, end), (name, template) in product(
            combinations(line_offsets, 2), templates
        ):
            shared_bigrams = set(pairwise(text[start:end].split())) & set(
                pairwise(template.split())
            )
            if (score := dice_coefficient(text[start:end], template)) >= 0.7:
                candidates.append(
                    (-(score**2) * len(shared_bigrams), start, -end, name)
                )
        for _, start, neg_end, name in sorted(candidates):
            if all(
                -neg_end <= other_start or other_end <= start
                for other_start, other_end, _ in expected
            ):
                expected.append((start, -neg_end, name))
        assert [
            match[:3] for match in TemplateIndex(templates, 0.7).scan(text)
        ] == expected


def test_detects_full_licences_from_template_dir(spark, tmp_path):
    rng = random.Random(18)
    template_dir = tmp_path / "licences"
    base_lines = generate_licence_lines(rng, 2000)
    revised_ending = generate_licence_lines(rng, 100)
    repeated_block = generate_licence_lines(rng, 9)
    templates = {
        "Long-1.0": base_lines,
        "Long-1.1": base_lines[:1900] + revised_ending,
        "Refrain": repeated_block * 5,
    }
    template_dir.mkdir()
    for name, lines in templates.items():
        (template_dir / f"{name}.txt").write_text("".join(lines))
    texts = [
        f"{generate_prose(rng, 40, 'east')}\n{mutate_words(rng, ''.join(lines), 2)}"
        for lines in templates.values()
    ]
    make_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_by_id(
        document_licenses(spark, str(tmp_path), str(template_dir))
    )
    assert [row.licenses for row in actual] == list(templates)
    assert all(
        row.dice > 0.99 and row.match_end - row.match_start > 100_000
        for row in actual[:2]
    )


def test_detects_full_licences_without_titles(spark, tmp_path):
    names = [
        "Apache-2.0",
        "EPL-2.0",
        "GPL-1.0",
        "GPL-2.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "MPL-2.0",
    ]
    full_texts = {
        name: text for name, text in build_standard_templates() if len(text) > 10_000
    }
    bodies = [full_texts[name].split("\n", 8)[-1] for name in names]
    make_corpus_df(spark, bodies).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_by_id(document_licenses(spark, str(tmp_path)))
    assert [row.licenses for row in actual] == names
    assert all(
        row.dice > 0.95 and row.match_end - row.match_start > 10_000 for row in actual
    )


def test_detects_spelling_variants_and_multiple_notices(spark):
    text = (
        "(c) Some One. ALL RIGHTS RESERVED. Parts:\n// released under the ＭＩＴ licence\n"
        + "Under the sea. " * 9000
    )
    [row] = scan_licenses(
        make_corpus_df(spark, [text + "This code is licensed under CC BY-SA 4.0"])
    ).collect()
    assert {match.license for match in row.license_matches} == {
        "LicenseRef-All-Rights-Reserved",
        "MIT",
        "CC-BY-SA-4.0",
    }


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        ("Copyright (c) 2020 Acme Inc, licensed under the MIT License", ["MIT"]),
        (
            "Copyright 2020 Acme Widgets Ltd, all rights reserved",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        ("# SPDX-License-Identifier: MIT", ["MIT"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("Licensed under the GNU General Public License, version 1.", ["GPL-1.0"]),
        (
            "Licensed under the GNU Lesser General Public License, version 2.",
            ["LGPL-2.0"],
        ),
        ("This work is licensed under CC BY-NC-SA 3.0", ["CC-BY-NC-SA-3.0"]),
        ("Licensed under the GNU General Public License, version 7.", []),
    ],
)
def test_notices_match_stated_version(notice, expected):
    index = TemplateIndex(build_standard_templates(), 0.8, same_version=True)
    assert [match.license for match in index.scan(notice)] == expected


def test_match_may_start_with_unrelated_words():
    clauses = generate_licence_lines(random.Random(19), 6)
    text = "one two three four five six seven eight nine ten " + "".join(clauses)
    [match] = TemplateIndex([("L", "".join(clauses))], 0.8).scan(
        text.replace("\n", " ", 1)
    )
    assert (match.start, match.dice) == (0, dice_coefficient(text, "".join(clauses)))


def test_detects_each_concatenated_licence():
    texts = {
        name: text for name, text in build_standard_templates() if len(text) > 5000
    }
    full_licences = [
        (name, texts[name]) for name in ("Apache-2.0", "GPL-3.0", "MPL-2.0")
    ] * 3
    matches = TemplateIndex(build_standard_templates(), 0.8, same_version=True).scan(
        "\n".join(text for _, text in full_licences)
    )
    assert [
        match.license for match in sorted(matches) if match.shared_bigrams > 400
    ] == [name for name, _ in full_licences]


def test_bounds_prune_most_candidates_in_concatenated_licences(monkeypatch):
    texts = {n: t for n, t in build_standard_templates() if len(t) > 5000}
    scored_starts = []
    original_sweep = licenses._BigramSequence.sweep

    def sweep_spy(sequence, starts, *args):
        scored_starts.extend(starts)
        return original_sweep(sequence, starts, *args)

    monkeypatch.setattr(licenses._BigramSequence, "sweep", sweep_spy)
    concatenated = "\n".join(texts.values())
    matches = TemplateIndex(build_standard_templates(), 0.8, same_version=True).scan(
        concatenated
    )
    assert [match.license for match in sorted(matches)] == list(texts)
    assert len(scored_starts) < concatenated.count("\n") / 2


def test_breaks_ties_by_licence_name():
    [match] = TemplateIndex(
        [("b", "free for all"), ("a", "Free, for all!"), ("c", "")], 0.8
    ).scan("free for all")
    assert match.license == "a"


def test_edge_case_rows_and_empty_tables(spark):
    docs_df = with_extra_columns(
        make_corpus_df(spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS)),
        "license_matches",
    )
    assert [row.license_matches for row in scan_licenses(docs_df).collect()] == [
        []
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
    assert (
        scan_licenses(make_corpus_df(spark, ["All rights reserved."]), [])
        .first()
        .license_matches
        == []
    )
