"""Run the shop's jobs from a shell or a scheduler. Results are printed as JSON lines."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from retailmart.functions.times import utc
from retailmart.plans.events import landing, metrics, summary
from retailmart.plans.events import queries as event_queries
from retailmart.plans.events.maintenance import EventArchive
from retailmart.plans.retail import build, quality
from retailmart.plans.retail import queries as retail_queries
from retailmart.plans.retail.customer_history import CustomerHistory
from retailmart.plans.retail.order_fact import OrderFact
from retailmart.plans.retail.schedule import Warehouse
from retailmart.plans.search import browsing, retrieval
from retailmart.plans.search import queries as search_queries
from retailmart.plans.search.index import SearchIndex
from retailmart.session import build_session
from retailmart.sources.documents import load_english_stop_words, read_corpus
from retailmart.sources.event_logs import read_log_lines
from retailmart.sources.exports import to_sorted_json_lines
from retailmart.sources.metric_files import DEFAULT_PREFIX
from retailmart.sources.raw import Catalog, read_raw, stream_raw
from retailmart.sources.tables import Table, publish
from retailmart.streaming.ingest import EventDedupStream, LogIngestStream
from retailmart.streaming.metrics import ClosedDaysStream, DailyMetricsStream
from retailmart.streaming.retail import CustomerHistoryStream, OrderUpsertStream
from retailmart.streaming.search import SearchAnswersStream
from retailmart.streaming.sessions import PurchaseAttributionStream, UserSessionsStream

REPORTS = {
    name: query
    for module in (event_queries, retail_queries, search_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "log-ingest": LogIngestStream,
    "event-dedup": EventDedupStream,
    "daily-metrics": DailyMetricsStream,
    "closed-days": ClosedDaysStream,
    "user-sessions": UserSessionsStream,
    "purchase-attribution": PurchaseAttributionStream,
    "order-upsert": OrderUpsertStream,
    "customer-history": CustomerHistoryStream,
    "search-answers": SearchAnswersStream,
}

# Each command's options are derived from its function's parameter names.
OPTIONS = {
    "logs": {"help": "folder of JSON-lines event logs"},
    "raw": {"help": "folder of raw tables, each named <table>.parquet"},
    "schema": {
        "help": "without --raw, the catalog schema of the raw tables; else the current one"
    },
    "snapshot": {
        "action": "store_true",
        "help": "serve the views from a copy of the raw tables",
    },
    "sql": {"help": "query over the ten models, by their names"},
    "table": {"help": "folder of one stored table"},
    "into": {
        "help": "folder of a table to store the rows in, instead of printing them"
    },
    "docs": {"help": "folder of Markdown documents"},
    "index": {"help": "folder of the search index"},
    "output": {"help": "folder of the job's stored results"},
    "prefix": {"help": "where in the output folder the metrics are published"},
    "day": {"type": date.fromisoformat, "help": "UTC day, as yyyy-mm-dd"},
    "at": {"type": utc, "help": "time of the run in ISO form; now if not given"},
    "incremental": {
        "action": "store_true",
        "help": "merge recent orders into the stored fact",
    },
    "full_refresh": {
        "action": "store_true",
        "help": "rebuild the fact from all changes",
    },
    "lookback_days": {
        "type": int,
        "help": "days before the newest stored order to take again",
    },
    "warn_hours": {
        "type": float,
        "help": "age of the newest update that causes a warning",
    },
    "error_hours": {
        "type": float,
        "help": "age of the newest update that causes a failure",
    },
    "stop_words": {
        "help": "text file with one word per line; Spark's English list if not given"
    },
    "query": {"help": "what to search for"},
    "k": {"type": int, "help": "number of results"},
    "requests": {"help": "Parquet table of request_id, q and k"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "job": {"choices": STREAMS, "metavar": "JOB", "help": "one of %(choices)s"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "files_per_batch": {
        "type": int,
        "help": "work through a backlog this many files at a time",
    },
}


def daily_metrics(
    spark: SparkSession, logs: str, output: str, prefix: str = DEFAULT_PREFIX
):
    """Publish event and unique user counts per day and event type."""
    print(metrics.run_daily_metrics(spark, logs, output, prefix))


def list_metrics(spark: SparkSession, output: str, prefix: str = DEFAULT_PREFIX):
    """Print the published daily metrics."""
    _print_rows(
        summary.read_published_records(spark, output, prefix).orderBy(
            metrics.METRIC_KEYS
        )
    )


def summarize_metrics(spark: SparkSession, output: str, prefix: str = DEFAULT_PREFIX):
    """Print the totals, event counts by type and date range of the published metrics."""
    _print_rows(summary.summarize_published(spark, output, prefix))


def store_metrics(spark: SparkSession, raw: str, output: str, day: date | None = None):
    """Write daily metrics for the raw events to a table, or recompute a single day."""
    events = read_raw(spark, raw, "raw_events")
    table_path = f"{output}/daily_metrics"
    if day is None:
        metrics.store_daily_metrics(events, table_path)
    else:
        metrics.rerun_day(events, table_path, day)


def land_events(spark: SparkSession, logs: str, output: str):
    """Parse logs into an event table partitioned by day, and quarantine undated lines."""
    lines = read_log_lines(spark, logs)
    landing.land_with_quarantine(lines, f"{output}/events", f"{output}/quarantine")


def archive_events(spark: SparkSession, raw: str, output: str):
    """Append the raw events to a table partitioned by day, one batch at a time."""
    EventArchive(spark, f"{output}/event_archive").deliver(
        read_raw(spark, raw, "raw_events")
    )


def compact_table(spark: SparkSession, table: str):
    """Compact a table's small files and print the superseded folders."""
    target_table = Table(spark, table)
    target_table.compact()
    for folder in target_table.superseded_folders():
        print(folder)


def build_marts(
    spark: SparkSession,
    output: str,
    raw: str | None = None,
    schema: str = "",
    incremental: bool = False,
    snapshot: bool = False,
):
    """Build the retail models and load the order status lookup."""
    build.build_retail(spark, raw or Catalog(schema), output, incremental, snapshot)
    build.store_order_statuses(spark, output)


def query_marts(spark: SparkSession, output: str, sql: str, into: str | None = None):
    """Run a SQL query against previously built models."""
    build.register_models(spark, output)
    _publish_or_print(spark.sql(sql), into)


def run_warehouse(
    spark: SparkSession, raw: str, output: str, at: datetime | None = None
):
    """Update and test the order fact and customer tables, then print the full run log."""
    warehouse = Warehouse(spark, f"{output}/warehouse")
    sources = ("order_loads", "raw_order_items", "customer_extracts")
    warehouse.run(
        *(read_raw(spark, raw, name) for name in sources), at or datetime.now(UTC)
    )
    _print_rows(warehouse.read_log().orderBy("loaded_at"))


def merge_loads(
    spark: SparkSession,
    raw: str,
    output: str,
    at: datetime | None = None,
    lookback_days: int = 0,
    full_refresh: bool = False,
):
    """Merge the order changes received so far into a separate order fact table."""
    loads = read_raw(spark, raw, "order_loads")
    items = read_raw(spark, raw, "raw_order_items")
    fact = OrderFact(spark, f"{output}/fct_orders_merged")
    fact.apply_load(loads, items, at or datetime.now(UTC), lookback_days, full_refresh)


def snapshot_customers(
    spark: SparkSession, raw: str, output: str, at: datetime | None = None
):
    """Record changes to the raw customers' email, city and state in the history table."""
    history = CustomerHistory(spark, f"{output}/customer_history")
    history.apply_extract(
        read_raw(spark, raw, "raw_customers"), at or datetime.now(UTC)
    )


def check_marts(spark: SparkSession, output: str) -> int:
    """Run data quality checks on the built marts; exit with 1 if any fails."""
    report = quality.check_marts(*build.read_marts(spark, output))
    _print_rows(report.outcomes.orderBy("check_name"))
    return 0 if report.passed else 1


def check_freshness(
    spark: SparkSession,
    raw: str,
    at: datetime | None = None,
    warn_hours: float = quality.WARN_AFTER / timedelta(hours=1),
    error_hours: float = quality.ERROR_AFTER / timedelta(hours=1),
) -> int:
    """Check the freshness of the raw orders; exit with 1 if the status is error."""
    freshness = quality.check_order_freshness(
        read_raw(spark, raw, "raw_orders"),
        at or datetime.now(UTC),
        warn_after=timedelta(hours=warn_hours),
        error_after=timedelta(hours=error_hours),
    ).cache()
    _print_rows(freshness)
    return 1 if freshness.first().status == "error" else 0


def list_documents(spark: SparkSession, docs: str, into: str | None = None):
    """List the searchable documents in corpus order."""
    _publish_or_print(
        browsing.list_documents(read_corpus(spark, docs)).orderBy("position"), into
    )


def build_index(
    spark: SparkSession, docs: str, index: str, stop_words: str | None = None
):
    """Index a folder of documents, replacing any existing index."""
    stop_words_df = (
        spark.read.text(stop_words).toDF("word")
        if stop_words
        else load_english_stop_words(spark)
    )
    SearchIndex.build(read_corpus(spark, docs), stop_words_df, index)


def refresh_index(spark: SparkSession, docs: str, index: str):
    """Add a folder of new or updated documents to the index."""
    SearchIndex.refresh(read_corpus(spark, docs), index)


def search(
    spark: SparkSession,
    docs: str,
    index: str,
    query: str,
    k: int = retrieval.DEFAULT_RESULTS,
):
    """Print the top-k documents for a query."""
    search_index = SearchIndex.open(spark, index)
    corpus = read_corpus(spark, docs)
    _print_rows(retrieval.search_text(search_index, corpus, query, k))


def answer_requests(
    spark: SparkSession, docs: str, index: str, requests: str, output: str
):
    """Write the top-k documents for every valid search request in a table."""
    search_index = SearchIndex.open(spark, index)
    corpus = read_corpus(spark, docs)
    publish(
        retrieval.search(search_index, corpus, spark.read.parquet(requests)),
        f"{output}/answers",
    )


def report(spark: SparkSession, name: str, raw: str, output: str):
    """Run a named batch query on the raw tables and store its result under that name."""
    publish(REPORTS[name](spark, raw), f"{output}/{name}")


def stream(
    spark: SparkSession,
    job: str,
    raw: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
):
    """Resume a streaming job on a raw table's files, by default until it has caught up."""
    stream_job = STREAMS[job].for_raw_tables(spark, raw, f"{output}/{job}")
    source = stream_raw(spark, raw, stream_job.source_table, files_per_batch)
    if every is None:
        stream_job.catch_up(source)
    else:
        stream_job.start(source, processingTime=every).awaitTermination()


COMMANDS = (
    daily_metrics,
    list_metrics,
    summarize_metrics,
    store_metrics,
    land_events,
    archive_events,
    compact_table,
    build_marts,
    query_marts,
    run_warehouse,
    merge_loads,
    snapshot_customers,
    check_marts,
    check_freshness,
    list_documents,
    build_index,
    refresh_index,
    search,
    answer_requests,
    report,
    stream,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(message)s")
    return command(spark or build_session(), **options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retailmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for option in parameters:
            subparser.add_argument(
                f"--{_to_kebab_case(option.name)}",
                required=option.default is option.empty,
                default=option.default,
                **OPTIONS[option.name],
            )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _publish_or_print(df: DataFrame, into: str | None) -> None:
    if into:
        publish(df, into)
    else:
        _print_rows(df)


def _print_rows(df: DataFrame) -> None:
    for (line,) in to_sorted_json_lines(df).toLocalIterator():
        print(line)
