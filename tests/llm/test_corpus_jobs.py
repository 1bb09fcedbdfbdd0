"""Test the corpus jobs on the supplied tables, and the pipeline on a corpus with injected defects."""

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from kinetrace.llm import (
    decontamination,
    jaccard_join,
    language,
    licenses,
    lm_scoring,
    packing,
    quality_classifier,
    quality_rules,
    sanitisation,
    token_counts,
)
from kinetrace.llm.corpus import read_documents
from kinetrace.llm.decontamination_sql import BENCHMARK_CONTAMINATION_SQL
from kinetrace.llm.jaccard_join_sql import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    NEAR_DUPLICATE_LINK_COUNTS_SQL,
)
from kinetrace.sources.storage import materialise
from tests.llm.test_lm_scoring import reference_unigram_scores
from tests.llm.test_quality import plain_statistics
from tests.llm.test_sanitisation import plain_spans
from tests.llm.test_tokens_and_packing import (
    BYTE_BPE,
    WORD_BPE,
    reference_token_ids,
    get_sequence_lengths,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    mutate_words,
    make_corpus_df,
    generate_labelled_texts,
    generate_prose,
    with_extra_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(supplied) -> str:
    return str(supplied / "sf0.01")


@pytest.fixture(scope="module")
def documents(data_dir) -> pd.DataFrame:
    table = pd.read_parquet(f"{data_dir}/documents.parquet")
    table["checksum"] = [zlib.crc32(str(doc_id).encode()) for doc_id in table.doc_id]
    return table.merge(
        pd.read_parquet(f"{data_dir}/labels.parquet"), "left"
    ).sort_values("doc_id", ignore_index=True)


def run_job(job, spark, data_dir) -> pd.DataFrame:
    return job(spark, data_dir).toPandas().sort_values("doc_id", ignore_index=True)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jaccard_join.near_duplicate_components, NEAR_DUPLICATE_COMPONENTS_SQL),
        (jaccard_join.near_duplicate_link_counts, NEAR_DUPLICATE_LINK_COUNTS_SQL),
        (decontamination.benchmark_contamination, BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near_duplicates", "link_counts", "contamination"],
)
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(job(spark, data_dir), connection.sql(sql).to_arrow_table())


def test_near_duplicates_include_link_counts(spark, tmp_path):
    # Adjacent texts meet the similarity threshold, but the first and third do not.
    chain = [
        " ".join(f"w{i}" for i in range(start, start + 104)) for start in (0, 10, 20)
    ]
    make_corpus_df(spark, [*chain, chain[0], "alone"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted_by_id(
        jaccard_join.near_duplicate_link_counts(spark, str(tmp_path))
    )
    assert [(row.component_id, row.n_links) for row in actual] == [
        (0, 2),
        (0, 3),
        (0, 1),
        (0, 2),
        (4, 0),
    ]


def test_detects_licences_mentioned_in_text(spark, data_dir, documents):
    actual = run_job(licenses.document_licenses, spark, data_dir)
    assert actual.license.notna().equals(
        documents.text.str.contains("(?i)license|rights reserved")
    )
    assert actual.licenses.str.contains("MIT").equals(
        documents.text.str.contains("MIT License")
    )


def test_pii_span_digests(spark, data_dir, documents):
    actual = run_job(sanitisation.personal_data_spans, spark, data_dir)
    for text, row in zip(documents.text, actual.itertuples(), strict=True):
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text)
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row.spans.partition(",term")[0] == expected_spans
        assert row[2:6] == tuple(
            map(expected_spans.count, ("email", "ip", "card", "phone"))
        )
    assert actual.spans.str.contains("term").any()


def test_quality_rule_results(spark, data_dir, documents):
    actual = run_job(quality_rules.document_rule_verdicts, spark, data_dir)
    expected = pd.DataFrame(map(plain_statistics, documents.text))
    count_cols = list(actual.columns[1:6])
    assert actual[count_cols].equals(expected[count_cols])
    assert actual.base_failed.equals(
        expected.eval("n_words < 10 or n_repeat_words * 5 > n_words")
    )
    assert actual.kept[documents.quality == 0].mean() < 0.05
    assert actual.kept[(documents.quality == 1) & ~actual.base_failed].mean() > 0.98


def test_quality_scores(spark, data_dir, documents):
    actual = run_job(quality_classifier.document_quality_scores, spark, data_dir)
    assert (
        actual.held_out.equals(documents.checksum % 5 == 0)
        and (actual.predicted == (actual.score >= 0.3)).all()
    )
    assert (actual.predicted == documents.quality)[
        actual.held_out & documents.quality.notna()
    ].mean() > 0.95


def test_language_identification(spark, data_dir, documents):
    actual = run_job(language.document_languages, spark, data_dir)
    assert actual.held_out.equals(documents.checksum % 3 == 1)
    assert (actual.lang_pred == documents.lang)[actual.held_out].mean() > 0.98


def test_token_counts(spark, data_dir, documents):
    counts = map(len, reference_token_ids(BYTE_BPE, documents.text))
    expected = [
        (len(text.encode()), count, count > 1024)
        for text, count in zip(documents.text, counts)
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(
            token_counts.document_token_counts(spark, data_dir)
        )
    ] == expected


def test_likelihoods(spark, data_dir, documents):
    actual = run_job(lm_scoring.document_likelihoods, spark, data_dir)
    assert actual.held_out.equals(documents.checksum % 5 == 1)
    np.testing.assert_allclose(
        actual.iloc[:, 2:6],
        reference_unigram_scores(documents.text, actual.held_out),
        rtol=1e-10,
    )
    assert (actual.score > actual.base_score)[actual.held_out].mean() > 0.9


def test_packing_is_near_optimal(spark, data_dir, documents):
    sequence_lengths = get_sequence_lengths(
        packing.packed_documents(spark, data_dir).collect()
    )
    assert sum(sequence_lengths) == sum(
        len(ids) + 1 for ids in reference_token_ids(WORD_BPE, documents.text)
    )
    assert (
        max(sequence_lengths) == 2048
        and len(sequence_lengths) < sum(sequence_lengths) / 2048 + 2
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write labelled texts, then a duplicate, a near duplicate, a benchmark leak, a fake-email text and a null."""
    rng = random.Random(17)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts, labels = generate_labelled_texts(rng, 200)
    original = max((text for text, label in zip(texts, labels) if label), key=len)
    benchmark_item = generate_prose(rng, 14)
    texts += [
        original,
        mutate_words(rng, original, 1),
        generate_prose(rng, 90) + benchmark_item,
    ]
    texts += [f"{generate_prose(rng, 150)} someone@example.org", None]
    docs_df = make_corpus_df(spark, texts).selectExpr(
        "*", "'xx' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    pd.DataFrame({"doc_id": range(200), "quality": labels}).to_parquet(
        corpus_dir / "labels.parquet"
    )
    pd.DataFrame({"item_id": [0], "text": [benchmark_item]}).to_parquet(
        corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir), texts, labels


def test_pipeline_filters_masks_and_packs_documents(spark, planted):
    corpus_dir, texts, labels = planted
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id for row in chunks} - {204} == {
        *np.flatnonzero(labels).tolist(),
        203,
    }
    [masked_ids] = reference_token_ids(
        WORD_BPE, [texts[203].replace("someone@example.org", "[EMAIL]")]
    )
    assert [row.ids_crc32 for row in chunks if row.doc_id == 203] == [
        zlib.crc32(np.array([*masked_ids, 0], "<u4"))
    ]
    assert max(get_sequence_lengths(chunks)) <= 2048


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_table(spark, planted, name, stage):
    corpus_dir, _, _ = planted
    edge_case_df = make_corpus_df(
        spark,
        EDGE_CASE_TEXTS * 2,
        [*range(900, 900 + len(EDGE_CASE_TEXTS) - 1), None] * 2,
    )
    docs_df = with_extra_columns(
        read_documents(spark, corpus_dir).unionByName(edge_case_df, True),
        "score",
        "spans",
        "n_words",
        "label",
    )
    result_df, empty_df = (
        materialise(stage(spark, df, corpus_dir), name)
        for df in (docs_df, docs_df.where(lit(False)))
    )
    assert (
        result_df.count() > 100
        and empty_df.count() == 0
        and result_df.dtypes == empty_df.dtypes
    )
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    rows_per_doc = Counter(
        doc_id
        for (doc_id,) in result_df.where("doc_id >= 900").select("doc_id").collect()
    )
    if name == "quality_classifier":
        assert (
            set(rows_per_doc.values()) <= {2} and rows_per_doc[900] == rows_per_doc[901]
        )
    elif name == "packing":
        chunk_counts = (
            len(ids) // 2048 + 1
            for ids in reference_token_ids(WORD_BPE, EDGE_CASE_TEXTS[:-1])
        )
        assert rows_per_doc == {
            900 + i: 2 * count for i, count in enumerate(chunk_counts)
        }
    elif name == "near_duplicates":
        assert rows_per_doc == {
            900 + i: 1
            for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
            if text != "one two  three\n"
        }
    else:
        assert rows_per_doc == dict.fromkeys(range(900, 899 + len(EDGE_CASE_TEXTS)), 2)
