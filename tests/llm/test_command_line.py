"""Test that the corpus jobs run from the CLI and clean up the shared scratch directory."""

from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest

from kinetrace.llm.cli import main
from kinetrace.llm.scratch import materialise_and_clean_up, materialise
from kinetrace.sources.storage import get_current_version_path
from tests.llm.test_tokens_and_packing import WORD_BPE, reference_token_ids
from tests.llm.texts import make_corpus_df


@pytest.fixture
def scratch(spark) -> Path:
    return Path(
        urlsplit(materialise(spark.range(1), "earlier").inputFiles()[0]).path
    ).parents[1]


def test_each_run_publishes_a_version(spark, scratch, tmp_path):
    texts = ["some words", None, "and some more"]
    output = str(tmp_path / "out")
    paths_before = set(scratch.iterdir())
    make_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for job in ("licenses", "sequences"):
        main([job, str(tmp_path), output])
    assert (
        get_current_version_path(spark, output).endswith("v00002")
        and set(scratch.iterdir()) == paths_before
    )
    [row] = spark.read.parquet(get_current_version_path(spark, output)).collect()
    doc_tokens = dict(
        zip(row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]))
    )
    assert [doc_tokens[i].tolist() for i in range(3)] == [
        [*ids, 0] for ids in reference_token_ids(WORD_BPE, texts)
    ]


def test_failed_job_removes_only_its_own_scratch_tables(spark, scratch):
    paths_before = set(scratch.iterdir())

    def fail_after_materialising():
        materialise_and_clean_up(lambda: materialise(spark.range(3), "first"), "second")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        materialise_and_clean_up(fail_after_materialising, "third")
    assert set(scratch.iterdir()) == paths_before
