"""Run the service-request jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from civicgrid.municipality import CATCHMENT_STATION, CATCHMENT_SUBURB
from civicgrid.plans import (
    catchment,
    editions,
    estimates,
    geography,
    hex_layer,
    indexing,
    ingest,
    inputs,
    predictions,
    release,
    reports,
    roads,
    validation,
    wind,
    workflow,
)
from civicgrid.session import build_session
from civicgrid.sources import geojson, store

JOB_MODULES = (
    hex_layer,
    ingest,
    indexing,
    validation,
    geography,
    catchment,
    roads,
    wind,
    release,
    editions,
    reports,
    estimates,
    predictions,
)


def _load_hexagons(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    return hex_layer.load_features(geojson.read_documents(spark, folder), output_dir)


LOADERS = {
    "requests": ingest.load_request_csv,
    "hexagons": _load_hexagons,
    "suburbs": ingest.load_suburb_archives,
    "wind": ingest.load_wind_workbooks,
}


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take ``data_dir`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("civicgrid").setLevel(logging.INFO)

    if args.command == "list":
        for name, job in get_batch_jobs().items():
            print(f"{name:28}  {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        jobs = args.only or tuple(workflow.JOB_OUTPUTS)
        secret = args.secret_file and args.secret_file.read_text().strip()
        run_args = (jobs, args.strict, args.suburb, args.station, secret)
        workflow.run_all_with_restart(
            _get_spark_session(), args.data_dir, args.output_dir, *run_args
        ).show(truncate=False)
    elif args.command == "import":
        imported_df = inputs.import_table(
            _get_spark_session(), args.table, args.folder, args.data_dir
        )
        print(f"{args.table} has {imported_df.count()} rows")
    elif args.command == "load":
        loaded_df = LOADERS[args.kind](
            _get_spark_session(), args.folder, args.output_dir
        )
        print(f"{loaded_df.count()} rows are stored under {args.output_dir}")
    else:
        job = get_batch_jobs()[args.name]
        options = _parse_job_options(parser, job, args)
        result_df = job(_get_spark_session(), args.data_dir, **options)
        if "output_dir" not in options:
            result_df = store.publish_table(result_df, f"{args.output_dir}/{args.name}")
        print(f"{args.name} gave {result_df.count()} rows; see {args.output_dir}")


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _parse_job_options(
    parser: argparse.ArgumentParser, job: Callable, args: argparse.Namespace
) -> dict:
    param_types = job.__annotations__
    options = {"output_dir": args.output_dir} if "output_dir" in param_types else {}
    if args.secret_file and "secret" in param_types:
        options["secret"] = args.secret_file.read_text().strip()
    elif args.secret_file:
        parser.error(f"{args.name} takes no secret")
    elif param_types.get("secret") is str:
        parser.error(f"{args.name} needs --secret-file")
    if args.choose and "stations" not in param_types:
        parser.error(f"{args.name} takes no choice of suburbs")
    elif args.choose:
        options["stations"] = dict(choice.partition("=")[::2] for choice in args.choose)
    for name, _, value in (setting.partition("=") for setting in args.set):
        if name in ("data_dir", "secret") or param_types.get(name) not in (
            str,
            int,
            float,
            bool,
        ):
            parser.error(f"{args.name} has no parameter {name} to set")
        options[name] = (
            value.lower() == "true"
            if param_types[name] is bool
            else param_types[name](value)
        )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civicgrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the single jobs")

    import_parser = subparsers.add_parser(
        "import", help="build an input table from published files"
    )
    import_parser.add_argument("table", choices=inputs.READERS)
    import_parser.add_argument("folder")
    import_parser.add_argument("data_dir")

    run_parser = subparsers.add_parser(
        "run", help="extract, index and release; resumes after a stop"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument("--only", action="append", choices=workflow.JOB_OUTPUTS)
    run_parser.add_argument(
        "--strict", action="store_true", help="stop if too many joins fail"
    )
    run_parser.add_argument(
        "--suburb", default=CATCHMENT_SUBURB, help="whose catchment is released"
    )
    run_parser.add_argument(
        "--station", default=CATCHMENT_STATION, help="part of its wind sheet headers"
    )
    run_parser.add_argument(
        "--secret-file", type=Path, help="the key for keyed pseudonyms"
    )

    load_parser = subparsers.add_parser(
        "load", help="load a folder of further deliveries into tables"
    )
    load_parser.add_argument("kind", choices=LOADERS)
    load_parser.add_argument("folder")
    load_parser.add_argument("output_dir")

    job_parser = subparsers.add_parser(
        "job", help="run a single job and store its result"
    )
    job_parser.add_argument("name", choices=get_batch_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument("output_dir")
    job_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    job_parser.add_argument("--choose", action="append", metavar="SUBURB=STATION")
    job_parser.add_argument(
        "--secret-file", type=Path, help="the key for keyed pseudonyms"
    )
    return parser
