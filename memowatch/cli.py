"""Command-line interface: score a CSV of payments, or run any job on a directory of tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from memowatch.api import score_csv
from memowatch.errors import MemowatchError
from memowatch.models.classifiers import LogisticModel
from memowatch.models.onnx_export import serialize_logistic_classifier
from memowatch.operators.date_formats import CANDIDATE_FORMATS
from memowatch.operators.periods import Request
from memowatch.operators.scaling import Scale
from memowatch.plans import (
    behaviour,
    casework,
    evaluation,
    features,
    history,
    intake,
    learning,
    live,
    scoring,
    text,
)
from memowatch.session import build_session
from memowatch.sources.csv_files import CsvLayout
from memowatch.sources.storage import Folder, Output
from memowatch.sources.tables import Tables

JOB_MODULES = [
    scoring,
    features,
    text,
    intake,
    history,
    casework,
    behaviour,
    learning,
    evaluation,
    live,
]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public :mod:`memowatch.plans` functions whose first parameters are ``(spark, folder)``, by name."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and not name.startswith("_")
        and func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[:2] == ["spark", "folder"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="memowatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    jobs_parser = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    jobs_parser.add_argument(
        "job", nargs="?", choices=list(discover_jobs()), metavar="JOB"
    )

    score_parser = subparsers.add_parser(
        "score", help="turn a CSV of payments into a CSV of ranked pairs"
    )
    score_parser.add_argument(
        "-i",
        "--input",
        required=True,
        help="a CSV file of payments, or a folder of them",
    )
    score_parser.add_argument(
        "-o",
        "--output",
        required=True,
        help="the folder for the ranking, or its file with --one-file",
    )
    score_parser.add_argument(
        "-t",
        "--tables",
        required=True,
        help="the folder of word lists and model tables",
    )
    score_parser.add_argument(
        "-sm",
        "--score-month",
        type=int,
        help="the month to score, 1 to 12 (default: the latest)",
    )
    score_parser.add_argument(
        "-sy",
        "--score-year",
        type=int,
        help="its year (default: the latest with that month)",
    )
    score_parser.add_argument(
        "-l",
        "--lag",
        type=int,
        default=2,
        help="earlier months to use: 2 for long, 0 for short",
    )
    score_parser.add_argument(
        "-m",
        "--model",
        default="long",
        help="a stored model's name, or the path of a classifier",
    )
    score_parser.add_argument(
        "--scale", help="stored scaling statistics (default: scale over the input)"
    )
    score_parser.add_argument(
        "--compat",
        action="store_true",
        help="use the feature values of older classifiers",
    )
    score_parser.add_argument(
        "--id-type",
        choices=["bigint", "string"],
        default="bigint",
        help="the type of account ids",
    )
    score_parser.add_argument(
        "--date-format", help="a Spark datetime pattern (default: ISO)"
    )
    infer_dates_help = f"infer each file's date format, among these patterns for the day (default: {' '.join(CANDIDATE_FORMATS)})"
    score_parser.add_argument(
        "--infer-dates", nargs="*", metavar="PATTERN", help=infer_dates_help
    )
    score_parser.add_argument(
        "--one-file",
        action="store_true",
        help="write the ranking as one file at the output path",
    )

    export_parser = subparsers.add_parser(
        "export", help="write a logistic model as ONNX, to serve it outside Spark"
    )
    export_parser.add_argument(
        "-m",
        "--model",
        default="long",
        help="a stored model's name, or the path of refitted weights",
    )
    export_parser.add_argument(
        "-o", "--output", required=True, help="the folder for the file"
    )
    export_parser.add_argument(
        "-t", "--tables", required=True, help="the folder of model tables"
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=list(discover_jobs()), metavar="JOB")
    run_parser.add_argument(
        "settings",
        nargs="*",
        type=_setting,
        metavar="NAME=VALUE",
        help="further arguments of the job",
    )
    run_parser.add_argument(
        "-t", "--tables", required=True, help="the folder of input tables"
    )
    run_parser.add_argument(
        "-r",
        "--result",
        help="store the returned table here instead of showing its first rows",
    )
    run_parser.add_argument(
        "--enriched",
        help="the output of enrich_payments, to use instead of reading the descriptions",
    )
    run_parser.add_argument(
        "--pair-months",
        help="the output of relationship_months, to use instead of aggregating",
    )
    for subparser, model_type in product(
        [score_parser, run_parser], ["toxicity", "emotion"]
    ):
        subparser.add_argument(
            f"--{model_type}-checkpoint",
            help=f"a neural {model_type} model: its stored name, or its folder",
        )
    for subparser in (score_parser, run_parser):
        subparser.add_argument(
            "--word-pairs",
            help="the output of word_pair_counts, to split words by their context",
        )
        subparser.add_argument(
            "--repair-respellings",
            action="store_true",
            help="read 'w0rthl3ss' as 'worthless'",
        )
    return parser


def _build_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    model_options = [
        "toxicity_checkpoint",
        "emotion_checkpoint",
        "word_pairs",
        "repair_respellings",
    ]
    option_names = [*model_options, "enriched", "pair_months"]
    return Tables(
        spark,
        options.tables,
        **{name: getattr(options, name, None) for name in option_names},
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = _build_tables(spark, options)
    candidate_formats = (
        () if options.infer_dates is None else options.infer_dates or CANDIDATE_FORMATS
    )
    score_csv(
        spark,
        options.input,
        options.output,
        tables.text_models,
        tables.classifier(options.model),
        Request(options.score_month, options.score_year, options.lag),
        CsvLayout(options.id_type, options.date_format, candidate_formats),
        options.one_file,
        scale=(
            Scale.from_table(Output(spark, options.scale).read())
            if options.scale
            else None
        ),
        compat=options.compat,
    )
    print(
        options.output if options.one_file else Output(spark, options.output).current()
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    model = _build_tables(spark, options).classifier(options.model)
    if not isinstance(model, LogisticModel):
        raise MemowatchError(f"{options.model} is not a logistic model")
    with Output(spark, options.output).new_edition() as output_dir:
        Folder(spark, output_dir).write_bytes(
            "model.onnx", serialize_logistic_classifier(model.weights, model.bias)
        )
    print(f"{output_dir}/model.onnx")


def _setting(written: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = written.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _print_job_help(job_name: str | None) -> None:
    """Print a job's parameters and full docstring, or a one-line summary of every job if none is given."""
    if job_name is None:
        for name, func in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(func).splitlines()[0]}")
        return
    _, _, *params = inspect.signature(discover_jobs()[job_name]).parameters.values()
    print(
        job_name,
        *(
            f"{p.name}=..." if p.default is p.empty else f"[{p.name}={p.default}]"
            for p in params
        ),
    )
    print(inspect.getdoc(discover_jobs()[job_name]))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = discover_jobs()[options.job](
        spark, _build_tables(spark, options), **dict(options.settings)
    )
    if options.result is None:
        result_df.show()
        return
    Output(spark, options.result).write(result_df)
    print(Output(spark, options.result).current())


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        _print_job_help(options.job)
        return

    if options.command == "run":
        try:
            inspect.signature(discover_jobs()[options.job]).bind(
                None, options.tables, **dict(options.settings)
            )
        except TypeError as exc:
            parser.error(f"{options.job}: {exc}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("memowatch").setLevel(logging.INFO)
    handler = {"score": _score, "export": _export, "run": _run}[options.command]
    try:
        handler(SparkSession.getActiveSession() or build_session(), options)
    except MemowatchError as exc:
        parser.exit(1, f"memowatch: {exc}\n")
