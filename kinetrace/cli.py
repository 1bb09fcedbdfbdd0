"""Command-line interface for the library's jobs."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from kinetrace.jobs import JOBS
from kinetrace.models.lineup import CLASSIFIERS
from kinetrace.operators.splits import TrainingSet
from kinetrace.plans.cleaning import preprocess
from kinetrace.plans.folder_study import run_folder_study
from kinetrace.plans.importing import import_feature_tables
from kinetrace.plans.ingest import build_feature_tables
from kinetrace.plans.staged_study import run_study
from kinetrace.plans.training import QUICK_MODELS, read_cleaned_tables, train_models
from kinetrace.plans.wide_comparison import compare_on_counts
from kinetrace.session import create_session
from kinetrace.sources.csv_corpus import LOGGER_HEADERS
from kinetrace.sources.storage import publish_version, write_table
from kinetrace.sources.tables import read_all_columns
from kinetrace.study import MODALITIES

_MODALITIES = {modality.name: modality for modality in MODALITIES}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:<34}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or create_session(args.master)
    if args.command == "build-features":
        aliases = LOGGER_HEADERS if args.logger_headers else None
        build_feature_tables(
            spark, args.corpus, args.output, args.horizon_minutes, aliases
        )
    elif args.command == "import-features":
        import_feature_tables(spark, args.features, args.data_dir)
    elif args.command == "preprocess":
        preprocess(spark, dict(args.datasets), args.output)
    elif args.command == "train":
        vectors_path = args.vectors
        dataset = (
            TrainingSet.load(spark, vectors_path)
            if vectors_path
            else read_cleaned_tables(spark, *args.cleaned)
        )
        train_models(dataset, args.models, args.output).show()
    elif args.command == "study":
        modality = _MODALITIES[args.modality]
        horizon = args.horizon_minutes
        run_study(
            spark, args.data_dir, modality, None, args.output, args.model, horizon
        ).show()
    elif args.command == "study-folder":
        aliases = LOGGER_HEADERS if args.logger_headers else None
        participants_df = (
            spark.read.parquet(args.participants) if args.participants else None
        )
        paths = args.corpus, args.output
        run_folder_study(
            spark, *paths, args.horizon_minutes, participants_df, args.model, aliases
        ).show()
    elif args.command == "compare-counts":
        modality = _MODALITIES[args.modality]
        data_dir = args.data_dir
        samples_df = read_all_columns(spark, data_dir, modality)
        compare_on_counts(
            spark, data_dir, modality, samples_df, args.column, args.output, args.models
        ).show(40)
    else:
        _run_job(spark, args.job, args.data_dir, args.output)


def _run_job(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    job = JOBS[name]
    accepts_output = "output" in inspect.signature(job).parameters
    result_df = (
        job(spark, data_dir, output=output) if accepts_output else job(spark, data_dir)
    )
    if output:
        result_df = publish_version(
            spark, f"{output}/result", partial(write_table, result_df)
        )
    result_df.show()


def _parse_dataset_arg(argument: str) -> tuple[str, str]:
    name, _, location = argument.partition("=")
    if not name or not location:
        raise argparse.ArgumentTypeError(f"expected NAME=LOCATION, not {argument!r}")
    return name, location


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kinetrace", description="Identify headset wearers with Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run_cmd = subparsers.add_parser("run", help="run a job on a folder of study tables")
    run_cmd.add_argument("job", choices=JOBS, metavar="job")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument("--output", help="folder for the job's tables and its result")

    build_cmd = subparsers.add_parser(
        "build-features", help="summarise raw CSV recordings in four feature tables"
    )
    folder_cmd = subparsers.add_parser(
        "study-folder",
        help="go from raw CSV recordings to predictions, through CSV tables",
    )
    folder_cmd.add_argument(
        "--participants",
        help="Parquet table of the enrolled subjects; by default everyone is",
    )
    folder_cmd.add_argument(
        "--model",
        choices=CLASSIFIERS,
        default="quadratic_discriminant",
        metavar="MODEL",
    )
    for cmd in (build_cmd, folder_cmd):
        cmd.add_argument(
            "corpus", help="a tree of CSV files, or a folder with the uploads table"
        )
        cmd.add_argument("output")
        cmd.add_argument("horizon_minutes", type=int, nargs="?", default=10)
        cmd.add_argument(
            "--logger-headers",
            action="store_true",
            help="accept headers such as HeadPosX",
        )

    import_cmd = subparsers.add_parser(
        "import-features", help="turn four feature tables into study tables"
    )
    import_cmd.add_argument("features", help="folder with MODALITY_GAME_stat.csv")
    import_cmd.add_argument("data_dir")

    preprocess_cmd = subparsers.add_parser(
        "preprocess", help="clean named feature tables"
    )
    preprocess_cmd.add_argument("output")
    preprocess_cmd.add_argument(
        "datasets", type=_parse_dataset_arg, nargs="+", metavar="NAME=LOCATION"
    )

    train_cmd = subparsers.add_parser(
        "train", help="fit and score classifiers on tables that are already cleaned"
    )
    train_cmd.add_argument("output")
    source = train_cmd.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--cleaned",
        nargs=2,
        metavar=("SLOW", "FAST"),
        help="cleaned tables, as CSV or Parquet",
    )
    source.add_argument("--vectors", help="the output of a training_sets job")
    train_cmd.add_argument(
        "--models",
        nargs="+",
        choices=CLASSIFIERS,
        default=QUICK_MODELS,
        metavar="MODEL",
    )

    study_cmd = subparsers.add_parser(
        "study", help="go from raw samples, with all their columns, to predictions"
    )
    study_cmd.add_argument("modality", choices=_MODALITIES)
    study_cmd.add_argument("data_dir")
    study_cmd.add_argument("output")
    study_cmd.add_argument(
        "--model", choices=CLASSIFIERS, default="extra_trees", metavar="MODEL"
    )
    study_cmd.add_argument("--horizon-minutes", type=int, default=10)

    counts_cmd = subparsers.add_parser(
        "compare-counts",
        help="compare classifiers on the counts of a many-valued column",
    )
    counts_cmd.add_argument("modality", choices=_MODALITIES)
    counts_cmd.add_argument("data_dir")
    counts_cmd.add_argument("column", help="a text column of the sample table")
    counts_cmd.add_argument("output")
    counts_cmd.add_argument(
        "--models",
        nargs="+",
        choices=CLASSIFIERS,
        default=tuple(CLASSIFIERS),
        metavar="MODEL",
    )
    return parser
