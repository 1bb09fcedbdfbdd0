"""Command-line interface for the corpus jobs: ``python -m kinetrace.llm JOB CORPUS OUTPUT``."""

import argparse
from collections.abc import Sequence

from kinetrace.llm.conversation_repair import conversation_faults, repaired_turns
from kinetrace.llm.decontamination import benchmark_contamination
from kinetrace.llm.jaccard_join import (
    near_duplicate_components,
    near_duplicate_link_counts,
)
from kinetrace.llm.language import document_languages
from kinetrace.llm.licenses import document_licenses
from kinetrace.llm.lm_scoring import document_likelihoods
from kinetrace.llm.packing import packed_documents, training_sequences
from kinetrace.llm.quality_classifier import document_quality_scores
from kinetrace.llm.quality_rules import document_rule_verdicts
from kinetrace.llm.sanitisation import personal_data_spans
from kinetrace.llm.scratch import temporary_tables
from kinetrace.llm.token_alignment import document_alignments, vocabulary_mapping
from kinetrace.llm.token_counts import document_token_counts
from kinetrace.llm.winnowing import borrowed_passages, document_fingerprints
from kinetrace.session import create_session
from kinetrace.sources.storage import new_output

JOBS = {
    "licenses": document_licenses,
    "near-duplicates": near_duplicate_components,
    "link-counts": near_duplicate_link_counts,
    "personal-data": personal_data_spans,
    "quality-rules": document_rule_verdicts,
    "quality-scores": document_quality_scores,
    "contamination": benchmark_contamination,
    "languages": document_languages,
    "token-counts": document_token_counts,
    "likelihoods": document_likelihoods,
    "packing-layout": packed_documents,
    "sequences": training_sequences,
    "token-alignments": document_alignments,
    "vocabulary-mapping": vocabulary_mapping,
    "conversation-faults": conversation_faults,
    "repaired-turns": repaired_turns,
    "fingerprints": document_fingerprints,
    "borrowed-passages": borrowed_passages,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result as a new version in the output directory, and print the path."""
    parser = argparse.ArgumentParser(
        prog="python -m kinetrace.llm",
        description="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of the above")
    parser.add_argument("corpus", help="folder of the corpus tables")
    parser.add_argument("output", help="folder that receives a numbered version")
    args = parser.parse_args(argv)
    spark = create_session()
    with new_output(spark, args.job, args.output) as version_path, temporary_tables():
        JOBS[args.job](spark, args.corpus).write.parquet(version_path)
    print(version_path)
