"""The command line: ``python -m blotter COMMAND``, or the same through ``spark-submit``."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.buckets import SAMPLE_FRACTION
from blotter.jobs import corrections, loading, production
from blotter.jobs.classifiers import run_classifiers
from blotter.jobs.handover import publish_forest_model
from blotter.jobs.migration import LEGACY_REPORTS, reconcile_legacy
from blotter.jobs.report import REPORT_COLUMNS, republish_report, run_report
from blotter.jobs.study import run_study
from blotter.models.learners import RELEASABLE_LEARNERS as LEARNERS
from blotter.operators.prepare import REQUIRED_COLUMNS
from blotter.operators.spellings import merge_spellings
from blotter.queries.catalogue import QUERIES
from blotter.schema import TABLE_SCHEMAS
from blotter.session import build_session
from blotter.sources.archive import read_numbered_lines
from blotter.sources.incidents import SOURCE_FORMATS, incident_table, read_incidents
from blotter.sources.results import RESULT_FORMATS, read_result, save_result
from blotter.sources.synthetic import generate_incidents
from blotter.sources.versioned import VersionedFolder
from blotter.sources.yearly import is_yearly_table
from blotter.streaming.base import StreamJob
from blotter.streaming.bursts import BlockBursts
from blotter.streaming.counts import DailyDistrictCounts, LocationHotspots, ModelMonitor
from blotter.streaming.current import CurrentIncidents, TypeArrestRates
from blotter.streaming.logs import ArrestScoring, ExportIngest, MessageLog
from blotter.streaming.sources import (
    MAX_FILES_PER_BATCH,
    read_export_stream,
    read_parquet_stream,
)

MAX_DISPLAY_ROWS = 100

FEED_JOBS = {
    "log": MessageLog,
    "current": CurrentIncidents,
    "rates": TypeArrestRates,
    "hotspots": LocationHotspots,
    "daily": DailyDistrictCounts,
    "bursts": BlockBursts,
}

_REQUIRED_COLUMNS_WITH_ID = ("incident_id", *REQUIRED_COLUMNS)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report top offence types and places, yearly counts and arrest rates."""
    return run_report(_load_incidents(spark, args, REPORT_COLUMNS), args.output).sort(
        "section", "place"
    )


def classifiers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train three arrest classifiers on a sample and compare them."""
    models = run_classifiers(
        _load_incidents(spark, args, REQUIRED_COLUMNS), args.output, args.fraction
    )
    for table in ("comparison", "importances"):
        read_result(spark, args.output, table).show()
    return models


def study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the report and the classifiers in one go."""
    incidents = _load_incidents(spark, args, (*REPORT_COLUMNS, *REQUIRED_COLUMNS))
    return run_study(incidents, args.output, args.fraction).sort("section", "place")


def hand_over(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a two-class forest with its test metrics, importances and a table of all its scores."""
    publish_forest_model(
        _load_incidents(spark, args, _REQUIRED_COLUMNS_WITH_ID), args.output
    )
    return read_result(spark, args.output, "metrics")


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare an earlier system's tallies with fresh counts."""
    incidents = _load_incidents(spark, args, tuple(LEGACY_REPORTS.values()))
    return reconcile_legacy(
        _read_table(spark, args.tallies, "legacy_tallies"), incidents, args.output
    )


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load exports strictly, with a quarantine for the rejected lines."""
    load = loading.ValidatedLoad(spark, args.output)
    if args.exports:
        load.run(read_numbered_lines(spark, args.exports))
    else:
        load.run(_read_table(spark, args.lines, "export_lines"))
    return load.verdict_counts().sort("file_id", "verdict")


def infer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store CSV files of any layout as a table, with types inferred from all their values."""
    return loading.load_with_inferred_schema(spark, args.exports, args.output)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write incidents as CSV files that read back without loss."""
    loading.export_incidents(_load_incidents(spark, args), args.output)


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store incidents in one folder per year, or reload a single year."""
    if args.year is None:
        loading.publish_incidents(_load_incidents(spark, args), args.output)
    else:
        loading.republish_year(_load_incidents(spark, args), args.output, args.year)
    published = loading.get_published_table(spark, args.output).read()
    return loading.count_published_by_year(published).sort("report_year")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the feed into a stored incident table."""
    incidents = _load_incidents(spark, args, ["incident_id"])
    corrections.merge_feed(incidents, _read_feed(spark, args), args.output)
    if args.compact:
        incident_table(spark, args.output).compact()


def republish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the feed into a stored table, replace its report, and show which figures moved."""
    incidents = _load_incidents(spark, args, ["incident_id", *REPORT_COLUMNS])
    editions = republish_report(
        incidents, _read_feed(spark, args), args.table, args.output
    )
    return editions.sort("section", "new_place")


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Correct the stored counts per year and type from the feed."""
    incidents = _load_incidents(spark, args, ["incident_id", "primary_type", "arrest"])
    return corrections.refresh_report(incidents, _read_feed(spark, args), args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train one model on all train rows and release it."""
    model = production.train_model(
        _load_incidents(spark, args, _REQUIRED_COLUMNS_WITH_ID), LEARNERS[args.learner]
    )
    production.ModelStore(spark, args.model).release(model)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the feed with the released model."""
    store = production.ModelStore(spark, args.model)
    return (
        production.score_feed(_read_feed(spark, args), store, args.output)
        .groupBy("status")
        .count()
    )


def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain with the feed, and release the new model only if it is better."""
    incidents = _load_incidents(spark, args, _REQUIRED_COLUMNS_WITH_ID)
    store = production.ModelStore(spark, args.model)
    return production.retrain(
        incidents, _read_feed(spark, args), store, LEARNERS[args.learner]
    )


def stream_exports(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Append each CSV export that arrives in a folder to a table."""
    lines = read_export_stream(spark, args.watch, args.files_per_batch)
    return _run_streaming_job(ExportIngest(spark, args.output), lines, args)


def stream_feed(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Keep one kind of table up to date from arriving feed files."""
    return _run_streaming_job(
        FEED_JOBS[args.job](spark, args.output), _read_stream(spark, args), args
    )


def stream_scores(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Score arriving feed files with the model that was in production at the first start."""
    job = ArrestScoring(spark, args.output)
    if not job.store.has_model():
        job.store.release(production.ModelStore(spark, args.model).load())
    return _run_streaming_job(job, _read_stream(spark, args), args)


def stream_monitor(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Keep daily confusion counts from arriving files of scored records."""
    job = ModelMonitor(spark, args.output, _read_table(spark, args.runs, "model_runs"))
    return _run_streaming_job(job, _read_stream(spark, args, "scored_records"), args)


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Answer one of the ready-made queries over a data folder."""
    result = QUERIES[args.name](spark, args.data)
    if not args.save:
        return result
    print(save_result(result, args.save, args.save_as))
    return None


def current(spark: SparkSession, args: Namespace) -> None:
    """Print where an output folder keeps its current version, for other tools to read."""
    folder = VersionedFolder(spark, args.output)
    if is_yearly_table(folder):
        print(*loading.get_published_table(spark, args.output).live_folders(), sep="\n")
    elif len(folder.published()) == 1:
        print(folder.current())
    else:
        raise SystemExit(
            "corrections lie beside this table; fold them in with merge --compact"
        )


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List an output folder's earlier versions, which may be removed."""
    folder = VersionedFolder(spark, args.output)
    table = (
        loading.get_published_table(spark, args.output)
        if is_yearly_table(folder)
        else folder
    )
    for path in table.superseded():
        print(path)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or in one of its own."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "input" in args and not args.input and args.format != "synthetic":
        parser.error("--input is required unless --format is synthetic")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    session = spark or build_session(f"blotter {args.command}")
    try:
        if (result := args.run(session, args)) is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=60)
    finally:
        if spark is None:
            session.stop()


def build_parser() -> ArgumentParser:
    """All commands with their options."""
    parser = ArgumentParser(prog="blotter", description="Incident analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Callable, *options: Callable[[ArgumentParser], object]) -> None:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option in options:
            option(command)

    output = _path_option("--output", "folder for the results")
    feed = _path_option("--feed", "Parquet table of feed messages")
    model = _path_option("--model", "folder of the production model")
    learner = _option("--learner", choices=LEARNERS, default="forest")
    fraction = _option(
        "--fraction", type=float, default=SAMPLE_FRACTION, help="share to sample"
    )
    compact = _option(
        "--compact", action="store_true", help="leave one plain Parquet table"
    )

    add(report, _source_options, output)
    add(classifiers, _source_options, output, fraction)
    add(study, _source_options, output, fraction)
    add(hand_over, _source_options, output)
    add(
        reconcile,
        _source_options,
        _path_option("--tallies", "Parquet table of earlier counts"),
        output,
    )
    add(validate, _line_options, output)
    add(
        infer,
        _path_option("--exports", "file or folder of CSV files with one header"),
        output,
    )
    add(export, _source_options, output)
    add(
        publish,
        _source_options,
        output,
        _option("--year", type=int, help="reload only this year"),
    )
    add(merge, _source_options, feed, output, compact)
    add(
        republish,
        _source_options,
        feed,
        _path_option("--table", "folder of the merged table"),
        output,
    )
    add(refresh, _source_options, feed, output)
    add(train, _source_options, model, learner)
    add(score, feed, model, output)
    add(retrain, _source_options, feed, model, learner)
    add(stream_exports, _stream_options, output)
    add(stream_feed, _option("job", choices=FEED_JOBS), _stream_options, output)
    add(stream_scores, _stream_options, model, output)
    add(
        stream_monitor,
        _stream_options,
        _path_option("--runs", "Parquet table of model runs"),
        output,
    )
    add(query, _query_options)
    add(current, output)
    add(superseded, output)
    return parser


def _option(name: str, **settings) -> Callable[[ArgumentParser], object]:
    return lambda command: command.add_argument(name, **settings)


def _path_option(name: str, meaning: str) -> Callable[[ArgumentParser], object]:
    return _option(name, required=True, metavar="PATH", help=meaning)


def _source_options(command: ArgumentParser) -> None:
    command.add_argument("--input", metavar="PATH", help="file or folder of incidents")
    command.add_argument(
        "--format", choices=[*SOURCE_FORMATS, "synthetic"], default="csv"
    )
    command.add_argument(
        "--rows", type=int, default=10_000, help="number of synthetic incidents"
    )
    command.add_argument(
        "--date-format", metavar="PATTERN", help="as in 'yyyy-MM-dd HH:mm'"
    )
    command.add_argument(
        "--column",
        type=_role,
        action="append",
        default=[],
        metavar="ROLE=NAME",
        help="take an incident column from another name, as in primary_type=Offence",
    )
    command.add_argument(
        "--merge-spellings",
        nargs="+",
        metavar="COLUMN",
        help="count these columns' variants in case and spacing as their usual spelling",
    )


def _line_options(command: ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--exports", metavar="PATH", help="file or folder of CSV exports"
    )
    source.add_argument(
        "--lines", metavar="PATH", help="Parquet table of archived export lines"
    )


def _stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--watch", required=True, metavar="PATH", help="folder of arriving files"
    )
    command.add_argument(
        "--interval", help="keep running and look this often, as in '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int, default=MAX_FILES_PER_BATCH)


def _query_options(command: ArgumentParser) -> None:
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command.add_argument(
        "--data", required=True, metavar="PATH", help="folder of Parquet tables"
    )
    command.add_argument(
        "--save", metavar="PATH", help="publish the result in this folder"
    )
    command.add_argument("--save-as", choices=RESULT_FORMATS, default="parquet")


def _role(text: str) -> tuple[str, str]:
    role, separator, name = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected ROLE=NAME, not {text!r}")
    return role, name


def _load_incidents(
    spark: SparkSession, args: Namespace, required: Sequence[str] = ()
) -> DataFrame:
    if args.format == "synthetic":
        return generate_incidents(spark, args.rows)
    roles = dict(args.column)
    incidents = read_incidents(
        spark, args.input, args.format, roles, required, args.date_format
    )
    return (
        merge_spellings(incidents, args.merge_spellings)
        if args.merge_spellings
        else incidents
    )


def _read_table(spark: SparkSession, path: str, layout: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[layout]).parquet(path)


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_table(spark, args.feed, "incident_feed")


def _read_stream(
    spark: SparkSession, args: Namespace, layout: str = "incident_feed"
) -> DataFrame:
    return read_parquet_stream(
        spark, args.watch, TABLE_SCHEMAS[layout], args.files_per_batch
    )


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, args: Namespace
) -> DataFrame | None:
    job.process(stream, args.interval)
    return job.result() if job.has_result() else None
