"""Pattern detection and analytics for card payments, on Spark."""

import argparse
import json
import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import utc_now
from tillwatch.jobs import corrections, loading, maintenance, outbox, statistics
from tillwatch.jobs.detect import DetectionJob
from tillwatch.jobs.ingest import IngestJob
from tillwatch.jobs.run import ingest_and_detect
from tillwatch.jobs.snapshot import restore, snapshot
from tillwatch.operators.chunking import CHUNK_SIZE
from tillwatch.plans.catalog import PLANS
from tillwatch.rules import Rules
from tillwatch.schemas import PAYMENT_FILE_LAYOUT
from tillwatch.session import build_session
from tillwatch.sources.chunk_files import CHUNKS_PER_GROUP
from tillwatch.sources.exports import FORMATS, read_importance, read_payments
from tillwatch.sources.folder import read_lines
from tillwatch.sources.sample import Sample
from tillwatch.store import Store
from tillwatch.streaming.detection import CHUNKS_PER_BATCH, StreamingDetection

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in ``spark`` or else in a session of its own."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    args.command(spark or build_session(args.master), args)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Ingest an export and detect on its chunks while it lands, until nothing is pending."""
    importance = read_importance(spark, args.importance, args.format)
    store = Store(spark, args.store)
    payments = _payments(spark, args)
    report = ingest_and_detect(
        store,
        payments,
        importance,
        args.export,
        args.chunk_size,
        _rules(args),
        args.lot_size,
    )
    print(json.dumps(report, sort_keys=True))


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Land an export as chunk files and register them as pending."""
    store = Store(spark, args.store)
    payments = _payments(spark, args)
    IngestJob(
        store, payments, args.export, args.chunk_size, args.lot_size, args.read_back
    ).run()


def _detect(spark: SparkSession, args: Arguments) -> None:
    """Work off the pending chunks, oldest first."""
    importance = read_importance(spark, args.importance, args.format)
    store = Store(spark, args.store)
    job = DetectionJob(
        store, importance, None, _rules(args), args.wave_size, args.skip_damaged
    )
    print(json.dumps(job.run(), sort_keys=True))


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Detect as a standing service on every chunk that is registered."""
    importance = read_importance(spark, args.importance, args.format)
    store = Store(spark, args.store)
    job = StreamingDetection(
        store, importance, None, _rules(args), args.chunks_per_batch, args.skip_damaged
    )
    job.watch(args.keep_polling).awaitTermination()
    print(json.dumps(job.report, sort_keys=True))


def _acknowledge(spark: SparkSession, args: Arguments) -> None:
    """Mark the detections that completed actions cover as acted on."""
    corrections.acknowledge(Store(spark, args.store), spark.read.parquet(args.actions))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Bring the stored upgrades up to date with a grown importance export."""
    importance = read_importance(spark, args.importance, args.format)
    corrections.backfill_upgrades(Store(spark, args.store), importance, _rules(args))


def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """Take processed chunks out of the totals and detections; by default, those sent twice."""
    store = Store(spark, args.store)
    if args.chunk_ids:
        chunks = spark.createDataFrame(args.chunk_ids, "string").toDF("chunk_id")
    else:
        lines = read_lines(spark, store.root, [PAYMENT_FILE_LAYOUT.folder])
        chunks = corrections.find_duplicate_chunks(store, lines)
    corrections.Withdrawals(store, _rules(args)).withdraw(chunks)


def _start_up(spark: SparkSession, args: Arguments) -> None:
    """Create the store's missing tables."""
    maintenance.start_up(Store(spark, args.store), args.skip_backlog)


def _register(spark: SparkSession, args: Arguments) -> None:
    """Register CSV files that others put into input-chunks/ as pending."""
    maintenance.register_new_files(Store(spark, args.store))


def _flush(spark: SparkSession, args: Arguments) -> None:
    """Store queued detections, except those that are stored already."""
    outbox.flush(Store(spark, args.store), spark.read.parquet(args.buffer), utc_now())


def _merge_pairs(spark: SparkSession, args: Arguments) -> None:
    """Add an export to the totals per customer and merchant, once."""
    payments = read_payments(spark, args.payments, args.format)
    statistics.add_to_pair_totals(
        Store(spark, args.store), payments, args.export, utc_now()
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Add the processed chunk files to a Parquet archive, split by day."""
    store = Store(spark, args.store)
    lines = read_lines(spark, store.root, [PAYMENT_FILE_LAYOUT.folder])
    loading.archive_processed(store.manifest.read(), lines, args.archive)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the whole detection table as CSV, a folder per run."""
    store = Store(spark, args.store)
    outbox.export(store, store.detections.read())


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Remove detections that were stored again under fresh ids."""
    maintenance.repair_detections(Store(spark, args.store))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Fold each table into one part, while no other job runs; list the folders that may go."""
    for path in maintenance.compact(Store(spark, args.store)):
        print(path)


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Write the store's tables and landed files as input tables for the plans."""
    snapshot(Store(spark, args.store), args.data_dir)


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Open a new store with the tables of a snapshot or of an earlier system."""
    restore(Store(spark, args.store), args.data_dir)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SELECT over the store's tables."""
    _write_or_show(Store(spark, args.store).select(args.query, args.parameters), args)


def _plan(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made plan on a folder of input tables."""
    _write_or_show(PLANS[args.name](spark, args.data_dir), args)


def _sample(spark: SparkSession, args: Arguments) -> None:
    """Write invented payments and importance rows, to try things out."""
    sample = Sample(rows=args.rows, seed=args.seed)
    sample.payments(spark).write.parquet(f"{args.data_dir}/payments.parquet")
    sample.importance(spark).write.parquet(
        f"{args.data_dir}/customer_importance.parquet"
    )


def _parser() -> Parser:
    parser = Parser(prog="tillwatch", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless the launcher sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Arguments], None], *shared: Parser
    ) -> Parser:
        name = command.__name__[1:].replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        added.set_defaults(command=command)
        return added

    store = _shared_argument("store", help="the store's folder")
    data_dir = _shared_argument("data_dir", help="the folder of input tables")
    output = _shared_argument(
        "--output", help="a new folder for the whole result; else some rows are shown"
    )
    payments = _shared_argument("--payments", required=True, help="the payment export")
    source = _shared_argument(
        "--format", choices=FORMATS, default=FORMATS[0], help="the exports' format"
    )
    export = _shared_argument(
        "--export", default="payments", help="names the export within the store"
    )
    chunking = _shared_argument(
        "--chunk-size", type=int, default=CHUNK_SIZE, metavar="ROWS"
    )
    chunking.add_argument(
        "--lot-size", type=int, default=CHUNKS_PER_GROUP, metavar="CHUNKS"
    )
    chunking.add_argument(
        "--quarantine",
        action="store_true",
        help="read raw CSV payments, setting bad lines aside",
    )
    damage = _shared_argument(
        "--skip-damaged", action="store_true", help="set damaged chunks aside"
    )
    importance = _shared_argument(
        "--importance", required=True, help="the customer importance export"
    )
    judging = Parser(add_help=False)
    for rule in fields(Rules):
        option = f"--{rule.name.replace('_', '-')}"
        judging.add_argument(
            option, type=int, default=rule.default, help="default: %(default)s"
        )

    add(_run, store, payments, source, export, chunking, importance, judging)
    ingest = add(_ingest, store, payments, source, export, chunking)
    ingest.add_argument(
        "--read-back", action="store_true", help="check each file once written"
    )
    detect = add(_detect, store, source, importance, judging, damage)
    detect.add_argument(
        "--wave-size", type=int, metavar="CHUNKS", help="default: all pending"
    )
    watch = add(_watch, store, source, importance, judging, damage)
    watch.add_argument(
        "--chunks-per-batch", type=int, default=CHUNKS_PER_BATCH, metavar="COUNT"
    )
    watch.add_argument(
        "--keep-polling", action="store_true", help="go on once caught up"
    )
    add(_acknowledge, store).add_argument(
        "actions", help="a Parquet table of completed actions"
    )
    add(_backfill, store, source, importance, judging)
    add(_withdraw, store, judging).add_argument(
        "chunk_ids", nargs="*", metavar="chunk_id"
    )
    start_up = add(_start_up, store)
    start_up.add_argument(
        "--skip-backlog", action="store_true", help="discard pending chunks"
    )
    for upkeep in (_register, _export, _repair, _compact):
        add(upkeep, store)
    add(_flush, store).add_argument(
        "buffer", help="a Parquet table of queued detections"
    )
    add(_merge_pairs, store, payments, source, export)
    add(_archive, store).add_argument("archive", help="the archive's folder")
    add(_snapshot, store, data_dir)
    add(_restore, store, data_dir)
    sql = add(_sql, store, output)
    sql.add_argument("query")
    sql.add_argument(
        "parameters", nargs="*", type=_value, help="a JSON value or text for each ?"
    )
    plan = add(
        _plan, _shared_argument("name", choices=PLANS, metavar="name"), data_dir, output
    )
    plan.formatter_class = argparse.RawDescriptionHelpFormatter
    plan.epilog = "\n".join(
        f"{name}\n    {PLANS[name].__doc__.splitlines()[0]}" for name in PLANS
    )
    sample = add(_sample, data_dir)
    sample.add_argument("--rows", type=int, default=Sample.rows)
    sample.add_argument("--seed", type=int, default=Sample.seed)
    return parser


def _shared_argument(name: str, **definition: Any) -> Parser:
    """An argument that several commands take."""
    parser = Parser(add_help=False)
    parser.add_argument(name, **definition)
    return parser


def _payments(spark: SparkSession, args: Arguments) -> DataFrame:
    if not args.quarantine:
        return read_payments(spark, args.payments, args.format)
    folder, name = posixpath.split(args.payments.rstrip("/"))
    lines = read_lines(spark, folder or ".", [name])
    if lines.isEmpty():
        raise FileNotFoundError(f"{args.payments} holds no lines")
    return loading.load_export(lines, f"{args.store}/loads/{args.export}")


def _rules(args: Arguments) -> Rules:
    return Rules(**{rule.name: getattr(args, rule.name) for rule in fields(Rules)})


def _value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
