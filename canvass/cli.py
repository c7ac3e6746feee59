"""Run campaign analytics jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from canvass.catalog import discover_jobs
from canvass.config import StudyConfig
from canvass.functions.eligibility import EligibilityRules
from canvass.models.bundle import load_bundles
from canvass.operators.fingerprints import file_fingerprints
from canvass.plans.deliveries import ingest_folder
from canvass.plans.saved_segments import publish_segments
from canvass.plans.scoring import publish_scores
from canvass.plans.study import run_study
from canvass.segments.segmenter import load_segmenters
from canvass.session import session_builder
from canvass.sources.deliveries import read_delivered_lines
from canvass.sources.releases import JobOutput
from canvass.sources.tables import read_snapshot_file

_STUDY_SETTINGS = ("outer_folds", "inner_folds", "settings", "seed", "folds_at_once")
_DEFAULT_RULES = asdict(EligibilityRules())


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = session_builder(f"canvass {options.command}").getOrCreate()
    options.action(spark, options).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="canvass", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_command(
        name: str, action: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument("--output", required=True, help="folder to publish in")
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of Parquet tables")

    add_command("ingest", _run_ingest).add_argument(
        "--files", required=True, help="folder of delivered files"
    )

    study_parser = add_command("study", _run_study)
    study_parser.add_argument(
        "--snapshot", required=True, help="Parquet table or tab-separated file"
    )
    study_parser.add_argument(
        "--dictionary",
        help="Parquet table; by default one made from the eligibility rules",
    )
    for name in _STUDY_SETTINGS:
        study_parser.add_argument(
            f"--{name.replace('_', '-')}", type=int, default=getattr(StudyConfig, name)
        )
    for name, default in _DEFAULT_RULES.items():
        arg_type = date.fromisoformat if isinstance(default, date) else type(default)
        study_parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, default=default
        )
    study_parser.add_argument(
        "--strict-edges",
        action="store_true",
        help="stop on tied or absent income quartiles",
    )

    score_parser = add_command("score", _run_score)
    score_parser.add_argument(
        "--model", required=True, help="a final candidate's output folder"
    )
    score_parser.add_argument(
        "--records", required=True, help="Parquet table or tab-separated file"
    )
    score_parser.add_argument(
        "--strict", action="store_true", help="stop on a record that cannot be scored"
    )

    segment_parser = add_command("segment", _run_segment)
    segment_parser.add_argument(
        "--model", required=True, help="a segmentation's output folder"
    )
    segment_parser.add_argument(
        "--records", required=True, help="Parquet table or tab-separated file"
    )
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job on a data folder and publish its output to the "result" subfolder."""
    job = discover_jobs()[options.job]
    output = JobOutput(spark, options.output)
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark,
        options.data,
        **({"output_dir": output.path} if accepts_output_dir else {}),
    )
    with JobOutput(spark, output.child("result")).publish(job=options.job) as release:
        return release.write_table(options.job, result_df)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally ingest new tab-separated snapshot files from a folder."""
    output = JobOutput(spark, options.output)
    ingest_folder(options.files, output)
    return output.current().table("files")


def _run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run or resume the full study on a labelled snapshot."""
    settings, rules = (
        {name: getattr(options, name) for name in names}
        for names in (_STUDY_SETTINGS, _DEFAULT_RULES)
    )
    config = StudyConfig(
        **settings,
        eligibility=EligibilityRules(**rules),
        strict_edges=options.strict_edges,
    )
    dictionary_df = (
        spark.read.parquet(options.dictionary) if options.dictionary else None
    )
    snapshot_df = _read_records(spark, options.snapshot)
    is_text = _is_text_file(options.snapshot)
    digest = (
        file_fingerprints(read_delivered_lines(spark, options.snapshot)).first().sha256
        if is_text
        else None
    )
    return run_study(
        snapshot_df, dictionary_df, JobOutput(spark, options.output), config, digest
    ).table("summary")


def _run_score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score customer records with a saved model and its frozen policy."""
    bundles = load_bundles(JobOutput(spark, options.model).current().table("bundle"))
    return publish_scores(
        _read_requests(spark, options.records),
        bundles,
        JobOutput(spark, options.output),
        options.strict,
    )


def _run_segment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Assign customer records to segments using a saved segmentation model."""
    segmenters = load_segmenters(
        JobOutput(spark, options.model).current().table("segmenters")
    )
    return publish_segments(
        _read_requests(spark, options.records),
        segmenters,
        JobOutput(spark, options.output),
    )


def _read_requests(spark: SparkSession, path: str) -> DataFrame:
    df = _read_records(spark, path)
    return (
        df
        if "request_id" in df.columns
        else df.selectExpr("customer_id AS request_id", "*")
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_snapshot_file(spark, path)
        if _is_text_file(path)
        else spark.read.parquet(path)
    )


def _is_text_file(path: str) -> bool:
    return path.lower().endswith((".csv", ".tsv", ".txt"))
