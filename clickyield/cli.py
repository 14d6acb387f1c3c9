"""Command-line interface: `python -m clickyield COMMAND ...`."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from clickyield.jobs import (
    analysis,
    calibration,
    exports,
    labelling,
    loading,
    scoring,
    training,
)
from clickyield.models.bundle import BundleError, bundle_status, load_bundle
from clickyield.models.training import TooFewVisitsError
from clickyield.operators.frames import create_literal_df
from clickyield.plans.catalog import named_queries
from clickyield.schemas import BUSINESS_TERM_SCHEMA
from clickyield.scratch import scratch_scope
from clickyield.session import build_session
from clickyield.sources.csv_files import CsvExports
from clickyield.sources.csv_output import write_csv
from clickyield.store.commits import get_current_version
from clickyield.store.traffic_store import Layout, Store
from clickyield.streaming.inbox import watch_inbox
from clickyield.terms import BusinessTerms
from clickyield.traffic import Source

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | str]

LOCATIONS = {
    "source": "a folder of Parquet tables, a folder of CSV exports, or a store",
    "output": "where to publish the result",
    "store": "the store's folder",
    "exports": "a folder of CSV exports",
    "sessions": "a CSV file of sessions, or a folder of them",
    "hits": "a CSV file of hits, or a folder of them",
    "inbox": "the folder where JSON files arrive",
    "archive": "the folder that loaded files move to",
    "model": "the saved model's folder",
    "requests": "a Parquet table of logged requests",
}


def _load_business_terms(
    spark: SparkSession, args: argparse.Namespace
) -> BusinessTerms | None:
    if args.terms is None:
        return None
    return BusinessTerms.from_table(
        spark.read.schema(BUSINESS_TERM_SCHEMA).parquet(args.terms)
    )


def _resolve_source(location: str, args: argparse.Namespace) -> Source:
    return CsvExports(sessions=location, hits=args.hits) if args.hits else location


def _setup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """create the store if it is absent, and audit it"""
    layout = Layout(session_buckets=args.session_buckets)
    return loading.set_up_store(spark, args.store, args.tables, layout=layout).audit()


def _bulk_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load CSV exports into the store"""
    return loading.bulk_load(spark, _resolve_source(args.exports, args), args.store)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load the waiting JSON files into the store"""
    return loading.ingest_inbox(
        spark, args.inbox, args.archive, args.store, strict=args.strict
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load JSON files into the store as a stream"""
    store = Store(spark, args.store)
    watch_inbox(store, args.inbox, args.archive, args.every)
    return store.overview()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """merge the files of many loads"""
    return loading.compact_store(spark, args.store).overview()


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """publish all reports and hypothesis tests"""
    return analysis.analyze(
        spark,
        _resolve_source(args.source, args),
        args.output,
        _load_business_terms(spark, args),
    )


def _label(spark: SparkSession, args: argparse.Namespace) -> str:
    """label the visits in raw CSV exports, without a store"""
    terms = _load_business_terms(spark, args)
    run = labelling.label_csv_exports(
        spark, args.sessions, args.hits, args.output, terms
    )
    return json.dumps(asdict(run.counts))


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """train and save a conversion model"""
    train = training.train_full if args.full else training.train_compact
    return train(
        spark,
        _resolve_source(args.source, args),
        args.model,
        _load_business_terms(spark, args),
    ).leaderboard()


def _calibrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """add realistic chances of converting to a saved model's forecasts"""
    visits_df = calibration.calibrate(
        spark, _resolve_source(args.source, args), args.model
    )
    return visits_df.groupBy("is_train").avg(
        "target", "probability", "calibrated_probability"
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """answer logged requests with a saved model"""
    return scoring.score_requests(spark, args.model, args.requests, args.output)


def _predict(spark: SparkSession, args: argparse.Namespace) -> str:
    """answer one request with a saved model"""
    request_df = create_literal_df(spark, [(args.request,)], "body string")
    return json.dumps(
        load_bundle(spark, args.model).answer_requests(request_df).first().asDict()
    )


def _health(spark: SparkSession, args: argparse.Namespace) -> str:
    """check that a saved model loads"""
    status = bundle_status(spark, args.model)
    if not status.model_loaded:
        raise BundleError(status.error)
    return json.dumps(asdict(status))


def _export_csv(spark: SparkSession, args: argparse.Namespace) -> str:
    """export the visits and their outcomes as CSV"""
    exports.export_labelled_csv(
        spark, args.source, args.output, _load_business_terms(spark, args)
    )
    return get_current_version(spark, args.output)


def _export_envelopes(spark: SparkSession, args: argparse.Namespace) -> str:
    """export visits and hits as JSON files that `ingest` accepts"""
    return exports.export_envelopes(spark, args.source, args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | str:
    """run one named query"""
    result_df = named_queries()[args.name](spark, args.source)
    if args.csv is None:
        return result_df
    write_csv(result_df, args.csv)
    return args.csv


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickyield", description="Web conversion analytics."
    )
    parser.add_argument("--master", help="the Spark master, if not the configured one")
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *locations: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for location in locations:
            command.add_argument(location, help=LOCATIONS[location])
        return command

    setup = add_command("setup", _setup, "store")
    setup.add_argument(
        "--tables", help="a folder of Parquet tables to fill a new store from"
    )
    setup.add_argument(
        "--session-buckets",
        type=int,
        default=Layout.session_buckets,
        help="how many subfolders a new store spreads its hits over",
    )
    bulk_load = add_command("bulk-load", _bulk_load, "exports", "store")
    ingest = add_command("ingest", _ingest, "inbox", "archive", "store")
    ingest.add_argument(
        "--strict", action="store_true", help="fail a file that repeats a session"
    )
    watch = add_command("watch", _watch, "inbox", "store")
    watch.add_argument("--archive", help=LOCATIONS["archive"])
    watch.add_argument(
        "--every", help='keep running, with an interval such as "1 minute"'
    )
    add_command("compact", _compact, "store")
    analyze = add_command("analyze", _analyze, "source", "output")
    label = add_command("label", _label, "sessions", "hits", "output")
    train = add_command("train", _train, "source", "model")
    train.add_argument(
        "--full", action="store_true", help="compare three models on all features"
    )
    calibrate = add_command("calibrate", _calibrate, "source", "model")
    add_command("score", _score, "model", "requests", "output")
    add_command("predict", _predict, "model").add_argument(
        "request", help="a JSON object"
    )
    add_command("health", _health, "model")
    export_csv = add_command("export-csv", _export_csv, "source", "output")
    add_command("export-envelopes", _export_envelopes, "source", "output")
    for command in (analyze, label, train, export_csv):
        command.add_argument("--terms", help="a Parquet table of business terms")
    for command in (analyze, train, calibrate, bulk_load):
        help_text = "the CSV file or folder of the hits; the first location then names the sessions"
        command.add_argument("--hits", help=help_text)

    queries = named_queries()
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("source", help=LOCATIONS["source"])
    query.add_argument("--csv", help="a new folder to write the whole result to")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {queries[name].__doc__}" for name in sorted(queries)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("clickyield").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_scope():
        try:
            result = args.run(spark, args)
        except (BundleError, TooFewVisitsError, FileNotFoundError) as error:
            print(f"clickyield: {error}", file=sys.stderr)
            return 1
        if isinstance(result, str):
            print(result)
        else:
            result.show(args.rows, truncate=60)
    return 0
