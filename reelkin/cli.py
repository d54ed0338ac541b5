"""Run a recommender or an ingestion job on files, or any job on a directory of tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.kmeans import DEFAULT_K, MAX_ITERATIONS
from reelkin.plans import (
    bands,
    clusters,
    evaluation,
    explore,
    factors,
    ingest,
    item_graph,
    neighbors,
    recommenders,
    serving,
)
from reelkin.session import build_session
from reelkin.settings import DEFAULT_SEED
from reelkin.sources.rating_files import CSV, TEXT
from reelkin.sources.results import write_results
from reelkin.sources.tables import FORMAT_OPTIONS
from reelkin.streaming import jobs as streams

_JOB_MODULES = (
    recommenders,
    serving,
    ingest,
    explore,
    clusters,
    neighbors,
    item_graph,
    bands,
    factors,
    evaluation,
    streams,
)
_LAYOUTS = {layout.name: layout for layout in (CSV, TEXT)}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions (those with a ``data_dir`` parameter), keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and "data_dir" in inspect.signature(function).parameters
    }


def run_job(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str,
    file_format: str = "parquet",
    options: Sequence[tuple[str, object]] = (),
) -> DataFrame:
    """Run a job by name and write its result, unless the job writes its own output."""
    job_fn = get_jobs()[job]
    if "output_dir" in inspect.signature(job_fn).parameters:
        return job_fn(spark, data_dir, output_dir, **dict(options))
    result_df = job_fn(spark, data_dir, **dict(options))
    return write_results(result_df, f"{output_dir}/{job}", file_format)


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, value if name.endswith("_dir") else json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelkin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the jobs.").set_defaults(action=None)

    def add_command(
        name: str, action: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(action))
        subparser.set_defaults(action=action)
        subparser.add_argument("--output", dest="output_dir", required=True)
        subparser.add_argument("--master", help="default: as spark-submit decides")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        return subparser

    run = add_command("run", run_job)
    run.add_argument("job", choices=get_jobs(), metavar="JOB")
    run.add_argument("--data", dest="data_dir", required=True)
    run.add_argument(
        "--format", dest="file_format", choices=FORMAT_OPTIONS, default="parquet"
    )
    run.add_argument(
        "--set",
        dest="options",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
    )

    user_based = add_command("user-based", recommenders.run_user_based)
    user_based.add_argument("--catalog", dest="catalog_path", required=True)
    user_based.add_argument("--answers", dest="answers_path", required=True)
    user_based.add_argument("--seed", type=int, default=DEFAULT_SEED)
    user_based.add_argument(
        "--include-unrated",
        action="store_true",
        help="also offer what the neighbor did not rate",
    )
    item_based = add_command("item-based", recommenders.run_item_based)
    item_based.add_argument("--sheets", dest="sheets_path", required=True)
    item_based.add_argument(
        "--require-match", action="store_true", help="skip unmatched bands"
    )
    item_based.add_argument(
        "--exclude-seen", action="store_true", help="skip movies already seen"
    )
    for command in (user_based, item_based):
        command.add_argument("--ratings", dest="ratings_path", required=True)
        command.add_argument(
            "--model", dest="model_dir", help="serve from this saved model"
        )
        command.add_argument("--k", type=int, default=DEFAULT_K)
        command.add_argument("--max-iter", type=int, default=MAX_ITERATIONS)

    load_ratings = add_command("load-ratings", ingest.load_rating_files)
    load_catalog = add_command("load-catalog", ingest.load_catalog_files)
    for command in (load_ratings, load_catalog):
        command.add_argument("path")
    for command, layout in ((user_based, CSV), (item_based, TEXT), (load_ratings, CSV)):
        command.add_argument("--layout", choices=_LAYOUTS, default=layout.name)
    for command in (user_based, item_based, load_ratings, load_catalog):
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default the process's arguments) and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    action = args.pop("action")
    if action is None:
        for name, job in get_jobs().items():
            print(f"{name:35}{_get_docstring_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    if "layout" in args:
        args["layout"] = _LAYOUTS[args["layout"]]
    spark = build_session(args.pop("master"))
    n_rows = args.pop("show")
    action(spark, **args).show(n_rows, truncate=60)
