"""Command-line interface with one subcommand per job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from scentboard.jobs import (
    archive,
    collection,
    dashboard,
    exploration,
    loading,
    publishing,
)
from scentboard.jobs.formats import audit_formats
from scentboard.jobs.history import read_archive_as_of, rebuild_history
from scentboard.jobs.inventory import inventory
from scentboard.jobs.nightly import update
from scentboard.jobs.salvage import salvage_records
from scentboard.operators.listings import Site
from scentboard.operators.outages import detect_outages
from scentboard.operators.pace import MAX_IDLE_GAP, CRAWL_DELAYS, pace_audit
from scentboard.operators.selection import Selection
from scentboard.plans.catalog import SUBJECTS, get_all_queries, get_subject_queries
from scentboard.session import build_session
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.inputs import read_table
from scentboard.sources.scratch import discarding_intermediates
from scentboard.streaming.catalog import STREAMS, start_stream
from scentboard.streaming.results import ingest_data_folder
from scentboard.vocabulary import ALL


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


OPTIONS = {
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--data": {"required": True, "help": "the collector's data folder"},
    "--archive": {"required": True, "help": "folder of the archive"},
    "--into": {"required": True, "help": "folder of the table to keep"},
    "--stored-tables": {
        "help": "folder of input tables whose stored rows are to be taken over"
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run (default: now)",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the first run to read",
    },
    "--at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO time to go back to",
    },
    "--base-url": {"default": Site.base_url, "help": "address of the results site"},
    "--years": {
        "type": int,
        "nargs": "+",
        "default": Site.years,
        "help": "years to collect",
    },
    "--list-types": {
        "nargs": "+",
        "default": Site.list_types,
        "help": "list types to collect",
    },
    "--salvage": {
        "action": "store_true",
        "help": "also follow the links of cut-off listings",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "report what would be collected; save nothing",
    },
    "--search-type": {
        "required": True,
        "help": "total, Inomhus, Utomhus, Fordon or Behållare",
    },
    "--type": {"dest": "typ", "default": ALL, "help": "competition type"},
    "--class": {"dest": "klass", "default": ALL, "help": "competition class"},
    "--judges": {"default": ALL, "help": "a panel's names, joined by ', '"},
    "--breed": {"default": ALL, "help": "the dog's breed"},
    "--dog": {"help": "a pedigree name"},
    "--no-reload": {
        "action": "store_true",
        "help": "use the flat table as last loaded",
    },
    "--size": {
        "type": int,
        "default": publishing.SAMPLE_SIZE,
        "help": "number of competitions",
    },
    "--delays": {
        "type": _seconds,
        "nargs": len(CRAWL_DELAYS),
        "default": CRAWL_DELAYS.values(),
        "metavar": tuple(CRAWL_DELAYS),
        "help": "seconds that must pass between two requests for each kind of page",
    },
    "--silence": {
        "type": _seconds,
        "default": MAX_IDLE_GAP,
        "help": "seconds that end a crawl",
    },
    "--interval": {
        "help": "keep running, with a batch this often, such as '5 minutes'"
    },
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "name": {"help": "a run, snapshot, sample or JSON array file in the data folder"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": list(get_all_queries()),
        "metavar": "query",
        "help": "see 'queries'",
    },
}


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(truncate=60)


def _build_site(args: Namespace) -> Site:
    return Site(args.base_url, args.years, args.list_types, salvage=args.salvage)


def _write_or_show(title: str, df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(title, df)


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.search_type, args.typ, args.klass, args.judges, args.breed)


def _get_run_time(args: Namespace) -> datetime:
    return args.run_at or datetime.now(timezone.utc)


def _read_stored_table(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame | None:
    return (
        read_table(spark, args.stored_tables, table_name)
        if args.stored_tables
        else None
    )


def collect(spark: SparkSession, args: Namespace) -> None:
    """Collect the listed competitions that are missing from the data folder."""
    crawl = collection.Crawl.from_tables(spark, args.tables)
    folder = DataFolder(spark, args.data)
    site = _build_site(args)
    if args.dry_run:
        run = collection.run_dry_collection(crawl, folder, site)
    else:
        run = collection.collect(crawl, folder, _get_run_time(args), site)
    _show("Summary", run.summary)
    _show("Left for the next run", run.backlog)


def resume(spark: SparkSession, args: Namespace) -> None:
    """Resume collection runs that stopped after saving their sub-page records."""
    folder = DataFolder(spark, args.data)
    stored_df = _read_stored_table(spark, args, "subpage_records")
    records_df = (
        collection.read_subpage_records(folder) if stored_df is None else stored_df
    )
    pages_df = read_table(spark, args.tables, "result_pages")
    _show(
        "Left for the next run",
        collection.resume(records_df, pages_df, folder, _get_run_time(args)).backlog,
    )


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Resume, collect, merge into the archive, publish its flat table and show ranking changes."""
    result = update(
        collection.Crawl.from_tables(spark, args.tables),
        DataFolder(spark, args.data),
        args.archive,
        _get_run_time(args),
        _build_site(args),
        stored=_read_stored_table(spark, args, "competitions"),
        waiting=_read_stored_table(spark, args, "subpage_records"),
        since=args.since,
    )
    print(
        f"{result.resumed} records resumed, {result.collected} collected, {result.added} added"
    )
    _write_or_show(
        "Standings",
        result.standings.orderBy(result.standings.rank_no.asc_nulls_last()),
        args,
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Report what each file and run in the data folder adds, and what salvage would recover."""
    _write_or_show(
        "Sources", inventory(DataFolder(spark, args.data)).orderBy("source"), args
    )


def formats(spark: SparkSession, args: Namespace) -> None:
    """Report schema drift: result file keys and types that loading drops or casts to string."""
    audit_df = audit_formats(DataFolder(spark, args.data))
    _write_or_show(
        "Departures",
        audit_df.filter(audit_df.verdict != "read").orderBy("path", "kind"),
        args,
    )


def salvage(spark: SparkSession, args: Namespace) -> None:
    """Recover competitions found only in corrupt result files and save them as a new run."""
    salvaged_df = salvage_records(DataFolder(spark, args.data), _get_run_time(args))
    print(f"{salvaged_df.count()} records salvaged")


def index(spark: SparkSession, args: Namespace) -> None:
    """Index the data folder's files in its ledger so that later runs can skip reading them."""
    previous_results = collection.load_previous_results(DataFolder(spark, args.data))
    previous_results.remember()
    print(f"{len(previous_results.loose_sources)} files and runs entered")


def listings(spark: SparkSession, args: Namespace) -> None:
    """Report each listing's outages and their causes, ongoing outages first."""
    responses_df = read_table(spark, args.tables, "listing_responses")
    outages_df = detect_outages(
        responses_df, Site(years=args.years, list_types=args.list_types)
    )
    _write_or_show(
        "Outages",
        outages_df.orderBy(outages_df.ended_at.desc_nulls_first(), "began_at"),
        args,
    )


def pace(spark: SparkSession, args: Namespace) -> None:
    """Check that each crawl respected the minimum delays between requests."""
    logs = collection.Crawl.from_tables(spark, args.tables).by_page_kind()
    _write_or_show(
        "Crawls",
        pace_audit(logs, dict(zip(CRAWL_DELAYS, args.delays)), args.silence),
        args,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the result files into the flat table of searches."""
    result = loading.load_searches(DataFolder(spark, args.data), args.into)
    print(f"Loaded {result.searches.count()} searches")


def _update_archive(spark: SparkSession, args: Namespace, merge_fn: Callable) -> None:
    parsed_files = DataFolder(spark, args.data).parsed_results(args.since)
    result = merge_fn(
        parsed_files, args.archive, _read_stored_table(spark, args, "competitions")
    )
    print(
        f"{result.records.count()} records archived, {result.set_aside.count()} set aside"
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Insert new competitions into the archive, keeping the earliest collected version."""
    _update_archive(spark, args, archive.merge_new)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert competitions into the archive, keeping the latest version."""
    _update_archive(spark, args, archive.upsert_corrected)


def history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the full version history of each competition record."""
    parsed_files = DataFolder(spark, args.data).parsed_results()
    result = rebuild_history(
        parsed_files, args.archive, _read_stored_table(spark, args, "competitions")
    )
    print(
        f"{result.records.count()} periods written, {result.set_aside.count()} set aside"
    )


def rewind(spark: SparkSession, args: Namespace) -> None:
    """Read a point-in-time snapshot of the archive from its history."""
    _write_or_show(
        f"As of {args.at}", read_archive_as_of(spark, args.archive, args.at), args
    )


def scorecards(spark: SparkSession, args: Namespace) -> None:
    """Write one scorecard row per competition and team."""
    records_df = read_table(spark, args.tables, "competitions")
    _show("Scorecards", publishing.publish_scorecards(records_df, args.into))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Write the flat table with duplicates removed, dates parsed and missing names filled."""
    searches_df = read_table(spark, args.tables, "participants")
    print(
        f"{publishing.publish_repaired_searches(searches_df, args.into).count()} different searches written"
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish an archive as input tables for the other commands and the queries."""
    publishing.publish_tables(spark, args.archive, args.tables)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the stored competitions and split them into clean and quarantine tables."""
    result = archive.validate(read_table(spark, args.tables, "competitions"), args.into)
    print(
        f"{result.clean.count()} records clean, {result.quarantine.count()} in quarantine"
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored competitions as one timestamped JSON snapshot."""
    records_df = read_table(spark, args.tables, "competitions")
    print(
        "Saved",
        publishing.export_snapshot(records_df, DataFolder(spark, args.data)).name,
    )


def sample(spark: SparkSession, args: Namespace) -> None:
    """Export a deterministic sample of the stored competitions."""
    records_df = read_table(spark, args.tables, "competitions")
    print(
        "Saved",
        publishing.export_sample(
            records_df, DataFolder(spark, args.data), args.size
        ).name,
    )


def explore(spark: SparkSession, args: Namespace) -> None:
    """Show a summary and a preview of the stored competitions."""
    _show_exploration(read_table(spark, args.tables, "competitions"), args.dog)


def panels(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard tables for the selected filters."""
    if args.no_reload:
        view = dashboard.open_dashboard(
            spark, args.into, _build_selection(args), args.dog
        )
    else:
        folder = DataFolder(spark, args.data)
        view = dashboard.refresh_dashboard(
            folder, args.into, _build_selection(args), args.dog
        )
    _show_panels(view)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show the summary, preview and dashboard tables for a single named data set."""
    folder = DataFolder(spark, args.data)
    data_set, view = dashboard.open_data_set_dashboard(
        folder, args.name, _build_selection(args), args.dog
    )
    if view is None:
        raise SystemExit(f"{args.name}: {data_set.status}")
    _show_exploration(data_set.records, view.dog)
    _show_panels(view)


def _show_exploration(records_df: DataFrame, dog: str | None) -> None:
    exploration.explore(records_df, dog).orderBy("section", "item").show(
        100, truncate=60
    )
    _show("First searches", exploration.preview_searches(records_df))


def _show_panels(view: dashboard.Dashboard) -> None:
    _show("Filter choices", view.filter_choices().orderBy("choice_no", "field"))
    _show("Dogs on offer", view.dogs_on_offer().orderBy("choice_no"))
    for name, panel_df in view.panels().items():
        _show(name, panel_df.orderBy(*panel_df.columns))
    _show("Latest searches", view.recent_searches().orderBy("recent_no"))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the searches from the data folder's new result files to a flat table."""
    live_table = ingest_data_folder(
        DataFolder(spark, args.data), args.into, args.interval
    )
    print(f"{live_table.finish().count()} searches")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming table once, or continuously at a trigger interval."""
    live_table = start_stream(spark, args.stream, args.tables, args.into, args.interval)
    _show(args.stream, live_table.finish())


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the input tables."""
    _write_or_show(args.query, get_all_queries()[args.query](spark, args.tables), args)


COMMANDS = {
    collect: "--tables --data --run-at --base-url --years --list-types --salvage --dry-run",
    resume: "--tables --data --run-at --stored-tables",
    nightly: "--tables --data --archive --run-at --base-url --years --list-types --since "
    "--salvage --stored-tables --output",
    audit: "--data --output",
    formats: "--data --output",
    salvage: "--data --run-at",
    index: "--data",
    listings: "--tables --years --list-types --output",
    pace: "--tables --delays --silence --output",
    load: "--data --into",
    merge: "--data --archive --since --stored-tables",
    upsert: "--data --archive --since --stored-tables",
    history: "--data --archive --stored-tables",
    rewind: "--archive --at --output",
    scorecards: "--tables --into",
    repair: "--tables --into",
    publish: "--archive --tables",
    validate: "--tables --into",
    export: "--tables --data",
    sample: "--tables --data --size",
    explore: "--tables --dog",
    panels: "--data --into --search-type --type --class --judges --breed --dog --no-reload",
    show: "name --data --search-type --type --class --judges --breed --dog",
    ingest: "--data --into --interval",
    stream: "stream --tables --into --interval",
    query: "query --tables --output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scentboard")
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        job=None
    )
    for job, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _list_queries() -> None:
    for subject in SUBJECTS:
        print(subject)
        for name, query_fn in get_subject_queries(subject).items():
            print(f"  {name}: {query_fn.__doc__}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scentboard").setLevel(logging.INFO)
    spark = build_session(args.master)
    with discarding_intermediates(spark):
        args.job(spark, args)
