"""Analysis of web clicks on Apache Spark, in batch and live."""

import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics.quality import peek_topic
from clickweir.analytics.windows import BOUNCE_RATE, DEVICE_STATS, PAGE_VIEWS
from clickweir.jobs.backfill import backfill_page_summaries, backfill_window_metrics
from clickweir.jobs.batch_analysis import write_and_show_reports, run_batch_analysis
from clickweir.jobs.cleaning import write_clean_clicks
from clickweir.jobs.click_store import ClickStore, unify_clicks
from clickweir.jobs.compaction import TARGET_BYTES, ClickArchive
from clickweir.jobs.erasure import erase_users
from clickweir.jobs.page_totals import update_daily_page_totals
from clickweir.models import first_click
from clickweir.plans.catalog import PLANS
from clickweir.session import session_defaults
from clickweir.sources.history import read_history
from clickweir.sources.tables import read_clicks, read_legacy_clicks
from clickweir.sources.topic import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Start,
    Topic,
    publish_clicks,
)
from clickweir.storage import create_scratch_folder
from clickweir.streaming import ingest, metrics, purchases, sessions
from clickweir.streaming.consumer import CONSOLE_ROWS, DEFAULT_SALT_BUCKETS, Consumer
from clickweir.streaming.publisher import start_publishing
from clickweir.streaming.results import read_result
from clickweir.streaming.supervision import LiveOutput, run_until_stopped

SHOWN_ROWS = 50

LIVE_JOBS: dict[str, Callable[[Consumer], LiveOutput | list[LiveOutput]]] = {
    "analysis": metrics.start_live_analysis,
    "page-views": partial(metrics.start_window_metric, metric=PAGE_VIEWS),
    "device-stats": partial(metrics.start_window_metric, metric=DEVICE_STATS),
    "bounce-rate": partial(metrics.start_window_metric, metric=BOUNCE_RATE),
    "page-counts": metrics.start_page_counts,
    "closed-windows": metrics.start_closed_windows,
    "unique-visitors": metrics.start_unique_visitors,
    "trending-pages": metrics.start_trending_pages,
    "raw-messages": ingest.start_tail,
    "parse": ingest.start_parsing,
    "archive": ingest.start_archiving,
    "deduplicate": ingest.start_deduplicating,
    "consumption": ingest.start_consumption_report,
    "sessions": sessions.start_session_table,
    "visits": sessions.start_user_visits,
    "closed-visits": sessions.start_closed_visits,
    "assisted-conversions": purchases.start_assisted_conversions,
    "abandoned-baskets": purchases.start_abandoned_baskets,
}
BACKFILLS = {
    "window-metrics": backfill_window_metrics,
    "page-summaries": backfill_page_summaries,
}
PATH_HELP = {
    "clicks": "Parquet table of 13-field clicks",
    "legacy": "Parquet table of 8-field clicks",
    "history": "folder of JSON-lines files",
    "store": "Parquet table of clicks laid out by event_date",
    "recording": "Parquet table of topic messages",
    "requests": "Parquet table with a column user_id",
    "model": "folder of the saved model",
    "output": "folder for the results",
}


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Write and print the seven journey, conversion and time reports of a JSON-lines history."""
    if args.parquet:
        write_and_show_reports(
            spark.read.parquet(args.history), args.output, args.clicks_per_row
        )
    else:
        run_batch_analysis(spark, args.history, args.output, args.clicks_per_row)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Write the clicks without repeats and with unified spellings, and quarantine those without a usable time."""
    write_clean_clicks(read_clicks(spark, args.clicks), args.output)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Write copies of click and history tables without the rows of some users, and account for those rows."""
    tables = {
        PurePosixPath(path).stem: spark.read.parquet(path) for path in args.tables
    }
    if len(tables) < len(args.tables):
        raise SystemExit("The tables must have different names.")
    _show(
        erase_users(spark.read.parquet(args.requests), tables, args.output).orderBy(
            "source", "event_date"
        )
    )


def page_totals(spark: SparkSession, args: Namespace) -> None:
    """Apply new history files to the table of daily page totals."""
    update_daily_page_totals(spark, args.history, args.output)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Fill or repair a table that is derived day by day from the stored clicks."""
    BACKFILLS[args.table](read_clicks(spark, args.clicks), args.output, args.dates)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Add the topic's clicks that a store laid out by date doesn't hold yet. A rerun reads only new messages."""
    source = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{args.brokers or args.topic_folder}/{args.topic}"
    )
    change = ClickStore(spark, args.store).catch_up(
        _create_topic(args), f"{args.store}/_progress/{source}"
    )
    _show(change.orderBy("event_date", ascending=False))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of a click archive laid out by date. The replaced files stay until you delete them."""
    archive = ClickArchive(spark, args.store)
    _show(archive.compact(args.target_bytes).orderBy("event_date", ascending=False))
    if args.list_replaced:
        archive.replaced_files().write.text(args.list_replaced)


def unify(spark: SparkSession, args: Namespace) -> None:
    """Build one table that holds each click of the store, the history and the older records once."""
    sources = {
        "clicks": read_clicks(spark, args.clicks),
        "history": read_history(spark, args.history),
        "legacy": read_legacy_clicks(spark, args.legacy),
    }
    _show(unify_clicks(sources, args.output).orderBy("event_date", ascending=False))


def train(spark: SparkSession, args: Namespace) -> None:
    """Learn and save the model that tells from a first click how likely a session is to convert."""
    first_click.train(read_clicks(spark, args.clicks), "converted", args.before).save(
        args.model
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result = PLANS[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored clicks to the topic as JSON messages."""
    if args.follow:
        run_until_stopped(
            [start_publishing(spark, args.clicks, _create_topic(args), args.follow)]
        )
    else:
        publish_clicks(read_clicks(spark, args.clicks), _create_topic(args))


def order(spark: SparkSession, args: Namespace) -> None:
    """Copy a recording to a new topic folder that replays in broker order, as jobs with a tolerance need it."""
    FolderTopic(args.recording).in_broker_order(spark, args.output)


def peek(spark: SparkSession, args: Namespace) -> None:
    """Print the first messages of the topic."""
    peek_topic(_create_topic(args).read_start(spark, args.count), args.count).show(
        args.count, truncate=False
    )


def tail(spark: SparkSession, args: Namespace) -> None:
    """Print messages as they arrive, for a set time."""
    consumer = Consumer(
        spark,
        _create_topic(args),
        create_scratch_folder(spark, "tail"),
        args.start,
        args.catch_up,
    )
    ingest.show_tail(consumer, args.seconds, args.values_only)


def live(spark: SparkSession, args: Namespace) -> None:
    """Run a live job over the topic until it is interrupted. Started again, it resumes where it stopped."""
    started = LIVE_JOBS[args.job](_create_consumer(spark, args))
    run_until_stopped(
        [
            output.query
            for output in (started if isinstance(started, list) else [started])
        ]
    )


def alerts(spark: SparkSession, args: Namespace) -> None:
    """Watch for referrers whose live bounce rate is far above their rate in the stored clicks."""
    run_until_stopped(
        [
            metrics.start_bounce_alerts(
                _create_consumer(spark, args), read_clicks(spark, args.clicks)
            ).query
        ]
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score live sessions for their chance to convert, with a model saved by `train`."""
    run_until_stopped(
        [
            sessions.start_conversion_scores(
                _create_consumer(spark, args), args.model
            ).query
        ]
    )


def show(spark: SparkSession, args: Namespace) -> None:
    """Print the leading rows of a table that a live job keeps current, in its order and in full."""
    read_result(spark, args.table).show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    topic = _build_topic_parser()
    stream = _build_stream_parser()
    job = _build_job_parser()
    parser = ArgumentParser(prog="clickweir", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *path_names: str, options: Sequence[ArgumentParser] = ()
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        )
        added.set_defaults(run=run)
        for path in path_names:
            added.add_argument(path, help=PATH_HELP[path])
        return added

    analyzing = command(analyze, "history", "output")
    analyzing.add_argument(
        "--parquet", action="store_true", help="read a Parquet table of clicks instead"
    )
    analyzing.add_argument(
        "--clicks-per-row",
        type=int,
        help="continue longer page sequences in further rows",
    )
    command(clean, "clicks", "output")
    command(erase, "requests", "output").add_argument(
        "tables", nargs="+", help="Parquet tables of clicks or lines"
    )
    command(page_totals, "history", "output")
    backfilling = command(backfill, "clicks", "output")
    backfilling.add_argument("--table", choices=BACKFILLS, default="window-metrics")
    backfilling.add_argument(
        "--dates", type=date.fromisoformat, nargs="+", default=(), help="default: all"
    )
    command(merge, "store", options=[topic])
    compacting = command(compact, "store")
    compacting.add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES, help="default: %(default)s"
    )
    compacting.add_argument(
        "--list-replaced",
        metavar="FOLDER",
        help="write the names of all replaced files here",
    )
    command(unify, "clicks", "history", "legacy", "output")
    command(train, "clicks", "model").add_argument(
        "--before", type=date.fromisoformat, required=True
    )
    querying = command(query)
    querying.add_argument(
        "name", choices=PLANS, metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument(
        "data", help="folder that holds the tables, each as <table>.parquet"
    )
    querying.add_argument(
        "--output",
        help="write a new Parquet table instead of printing the leading rows",
    )
    publishing = command(publish, "clicks", options=[topic])
    publishing.add_argument(
        "--follow",
        metavar="PROGRESS",
        help="keep publishing new files, saving progress here",
    )
    command(order, "recording", "output")
    command(peek, options=[topic]).add_argument("--count", type=int, default=5)
    tailing = command(tail, options=[stream])
    tailing.add_argument(
        "--seconds",
        type=float,
        default=ingest.TAIL_SECONDS,
        help="default: %(default)s; may be inf",
    )
    tailing.add_argument(
        "--values-only",
        action="store_true",
        help="print only the values, every ten seconds",
    )
    command(live, options=[job]).add_argument("job", choices=LIVE_JOBS)
    command(alerts, "clicks", options=[job])
    command(score, "model", options=[job])
    showing = command(show)
    showing.add_argument("table", help="the table's folder under the job's output")
    showing.add_argument(
        "--rows", type=int, default=CONSOLE_ROWS, help="default: %(default)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("clickweir").getOrCreate()
    # Results don't depend on the session's time zone; this only makes printed times read as UTC.
    with session_defaults(spark, {"spark.sql.session.timeZone": "UTC"}):
        args.run(spark, args)


def _build_topic_parser() -> ArgumentParser:
    topic = ArgumentParser(add_help=False)
    place = topic.add_mutually_exclusive_group(required=True)
    place.add_argument("--brokers", help="Kafka bootstrap servers, as host:port")
    place.add_argument(
        "--topic-folder", help="a folder of messages that stands in for Kafka"
    )
    topic.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="the topic's name (default: %(default)s)"
    )
    topic.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    topic.add_argument(
        "--max-bytes-per-batch",
        type=int,
        help="how much of a topic folder a stream takes at once",
    )
    topic.add_argument(
        "--parse-tasks",
        type=int,
        help="deal each batch of a topic folder out over so many tasks",
    )
    return topic


def _build_stream_parser() -> ArgumentParser:
    stream = ArgumentParser(add_help=False, parents=[_build_topic_parser()])
    stream.add_argument(
        "--start",
        type=Start,
        choices=list(Start),
        default=Start.LATEST,
        help="for the first start",
    )
    stream.add_argument(
        "--catch-up",
        action="store_true",
        help="process what the topic holds now, then end",
    )
    return stream


def _build_job_parser() -> ArgumentParser:
    job = ArgumentParser(add_help=False, parents=[_build_stream_parser()])
    job.add_argument(
        "--output",
        required=True,
        help="folder for the job's tables and its saved progress",
    )
    job.add_argument(
        "--refresh-seconds", type=int, help="overrides each output's own pace"
    )
    job.add_argument(
        "--tolerance-minutes",
        type=int,
        help="leave out clicks this far off the broker's clock",
    )
    job.add_argument(
        "--lanes",
        type=int,
        default=DEFAULT_SALT_BUCKETS,
        help="tasks per busy user in a join; fixed once set",
    )
    job.add_argument(
        "--rewrite",
        action="store_true",
        help="write whole tables instead of their changed rows",
    )
    job.add_argument(
        "--console",
        action="store_true",
        help="also print each maintained table after a refresh",
    )
    return job


def _create_topic(args: Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(args.brokers, args.topic, dict(args.kafka_option))
    return FolderTopic(
        args.topic_folder, args.topic, args.max_bytes_per_batch, args.parse_tasks
    )


def _create_consumer(spark: SparkSession, args: Namespace) -> Consumer:
    return Consumer(
        spark,
        _create_topic(args),
        args.output,
        start=args.start,
        catch_up=args.catch_up,
        refresh_seconds=args.refresh_seconds,
        tolerance_minutes=args.tolerance_minutes,
        lanes=args.lanes,
        rewrite=args.rewrite,
        console=args.console,
    )


def _show(result: DataFrame) -> None:
    result.show(SHOWN_ROWS, truncate=60)
