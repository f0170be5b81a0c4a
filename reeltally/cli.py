"""The command line: ``python -m reeltally COMMAND STORE ...``. Cluster settings come from Spark's configuration."""

from __future__ import annotations

import argparse
import json
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType

from reeltally import schemas
from reeltally.analytics.genres import genre_members
from reeltally.analytics.search import search
from reeltally.analytics.views import register_views
from reeltally.functions.periods import SECONDS_PER_DAY
from reeltally.models.tastes import PERSONAL_LISTS
from reeltally.plans import history, incremental, load
from reeltally.plans.documents import DOCUMENTS, rebuild_documents
from reeltally.plans.erasure import erase_accounts
from reeltally.plans.external import publish_externally
from reeltally.plans.refresh import full_refresh
from reeltally.plans.statistics import publish_statistics
from reeltally.plans.upserts import upsert_documents
from reeltally.queries import all_queries
from reeltally.sources.delimited import LINE_FORMATS
from reeltally.sources.external import ExternalTable
from reeltally.sources.json_documents import read_documents
from reeltally.sources.manifests import ConflictError
from reeltally.sources.site import PEOPLE, Site
from reeltally.sources.store import NoSuchTableError, Store
from reeltally.streaming import activity, ingest, recommendations, statistics
from reeltally.streaming.runner import read_feed
from reeltally.workspace import scratch_scope

# A command does its work on the store and may return rows to be shown.
Command = Callable[[Store, Namespace], DataFrame | None]

MERGED_TABLES = {
    incremental.MOVIE_TOTALS: (incremental.start_totals, incremental.merge_into_totals),
    incremental.COUNTS_BY_MONTH: (
        incremental.start_monthly_counts,
        incremental.backfill_monthly_counts,
    ),
    incremental.CURRENT_VOTES: (
        incremental.start_current_votes,
        incremental.merge_into_current_votes,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"reeltally {args.command}").getOrCreate()
    try:
        with scratch_scope():
            result = args.run(
                Store(
                    spark, args.store, args.format, lookup_buckets=args.lookup_buckets
                ),
                args,
            )
            if result is not None:
                result.show(args.show, truncate=100)
    except (
        load.BadLineError,
        schemas.SchemaError,
        NoSuchTableError,
        ConflictError,
    ) as error:
        raise SystemExit(f"reeltally {args.command}: {error}") from error


def _load(store: Store, args: Namespace) -> None:
    """Replace the stored movies, ratings or tags by delivered text files."""
    load.load_files(store, _deliveries(args), load.OnBadLine(args.on_bad_line))


def _statistics(store: Store, args: Namespace) -> None:
    """Publish counts, monthly counts, averages and genre top lists."""
    publish_statistics(store, _get_target_store(store, args), args.time_zone, args.top)


def _documents(store: Store, args: Namespace) -> None:
    """Rebuild the search documents."""
    rebuild_documents(store, _get_target_store(store, args))


def _refresh(store: Store, args: Namespace) -> None:
    """Load, then publish statistics and search documents; run it again under the same id to resume."""
    stages = full_refresh(
        store, _deliveries(args), args.run_id, load.OnBadLine(args.on_bad_line)
    )
    print(f"stages run: {', '.join(stages) or 'none'}")


def _append_tags(store: Store, args: Namespace) -> None:
    """Append tag files to the tag documents."""
    load.append_tags(store, args.path)


def _load_json(store: Store, args: Namespace) -> None:
    """Conform an export of rating documents, one JSON object per line."""
    load.load_rating_documents(store, read_documents(store.spark, args.path))


def _upsert(store: Store, args: Namespace) -> None:
    """Write a Parquet batch of whole documents into a table by id."""
    upsert_documents(
        store,
        args.table,
        store.spark.read.parquet(args.path),
        args.id,
        args.order_by,
        args.batch_id,
    )


def _merge(store: Store, args: Namespace) -> None:
    """Merge a Parquet batch of ratings into a running table, which starts from the stored ratings."""
    start, merge = MERGED_TABLES[args.table]
    if args.table not in store:
        with store.commit() as commit:
            start(commit, Site(store).ratings)
    batch = schemas.conform_to_schema(
        store.spark.read.parquet(args.path), schemas.RATING
    )
    print("merged" if merge(store, batch, args.batch_id) else "already merged")


def _history(store: Store, args: Namespace) -> DataFrame:
    """Show the catalogue as it stood after a batch, first merging that batch into its history if a path is given."""
    if history.HISTORY not in store:
        with store.commit() as commit:
            history.init_history(commit, Site(store).movies)
    if args.merge:
        batch = schemas.conform_to_schema(
            store.spark.read.parquet(args.merge), schemas.change_schema(schemas.MOVIE)
        )
        history.merge_into_history(store, batch, args.batch_no)
    return history.catalogue_as_of(store, args.batch_no)


def _erase(store: Store, args: Namespace) -> None:
    """Erase the accounts in a Parquet batch of closures, and list the replaced folders that must still be deleted."""
    closures = schemas.conform_to_schema(
        store.spark.read.parquet(args.path), schemas.CLOSURE
    )
    for folder in erase_accounts(
        store, closures, args.batch_id, args.time_zone, args.top
    ):
        print(folder)


def _publish_externally(store: Store, args: Namespace) -> None:
    """Publish statistics and search documents from and to outside tables; the store gives only the genre terms."""
    tables = {
        name: ExternalTable(**table)
        for name, table in json.loads(Path(args.tables).read_text()).items()
    }
    publish_externally(store.spark, tables, Site(store).terms, args.time_zone, args.top)


def _watch(store: Store, args: Namespace) -> None:
    """Load text files as they land in a folder."""
    ingest.load_stream(
        store, args.path, LINE_FORMATS[args.kind], args.every
    ).awaitTermination()


def _stream(store: Store, args: Namespace) -> None:
    """Keep a table current from Parquet files of new ratings that land in a folder."""
    feed = read_feed(store.spark, args.path, schemas.change_schema(schemas.RATING))
    RATING_STREAMS[args.job](store, feed, every=args.every).awaitTermination()


def _stream_people(store: Store, args: Namespace) -> None:
    """Apply versioned user documents as their Parquet files land in a folder."""
    if PEOPLE in store and "seq" not in store.read(PEOPLE).columns:
        with store.commit() as commit:
            ingest.init_versioned_table(commit, PEOPLE, Site(store).people, "id")
    updates = read_feed(store.spark, args.path, schemas.change_schema(schemas.PERSON))
    ingest.upsert_stream(store, updates, PEOPLE, "id", args.every).awaitTermination()


def _stream_documents(store: Store, args: Namespace) -> None:
    """Keep the search documents current from two folders of Parquet files."""
    if DOCUMENTS not in store:
        rebuild_documents(store)
    tags = read_feed(store.spark, args.new_tags, schemas.TAG)
    updates = read_feed(
        store.spark, args.movie_updates, schemas.change_schema(schemas.MOVIE)
    )
    ingest.search_documents_stream(store, tags, updates, args.every).awaitTermination()


def _show(store: Store, args: Namespace) -> DataFrame:
    """Show a table."""
    return store.read(args.table)


def _lookup(store: Store, args: Namespace) -> DataFrame:
    """Show the rows of a few keys."""
    is_integer = isinstance(
        store.table(args.table).schema[args.column].dataType, IntegralType
    )
    return store.lookup(
        args.table, args.column, map(int if is_integer else str, args.keys)
    )


def _sql(store: Store, args: Namespace) -> DataFrame:
    """Run SQL on the views ratings and ratings_by_month."""
    register_views(Site(store).ratings, [args.time_zone])
    return store.spark.sql(args.statement)


def _search(store: Store, args: Namespace) -> DataFrame:
    """Search titles, plots and tags."""
    site = Site(store)
    return search(site.movies, site.tags, [args.text]).orderBy("pos")


def _query(store: Store, args: Namespace) -> DataFrame:
    """Run a ready-made query, and publish the result under its name if there is a target."""
    result = all_queries()[args.name](store.spark, store.location)
    target = _get_target_store(store, args)
    return target.publish(args.name, result, args.lookup_by) if target else result


def _import(store: Store, args: Namespace) -> None:
    """Replace the stored movies, ratings or tags from any Spark data source."""
    layout = LINE_FORMATS[args.kind]
    rows = _get_external_table(args).read(store.spark, layout.schema)
    store.publish(
        layout.table,
        rows.select(lit(args.source).alias("source_file"), "*"),
        layout.lookup_by,
    )


def _export(store: Store, args: Namespace) -> None:
    """Write a table to any Spark data source."""
    _get_external_table(args).write(store.read(args.table), args.mode)


def _compact(store: Store, args: Namespace) -> None:
    """Rewrite a table that many small writes have fragmented."""
    with store.commit() as commit:
        commit.compact(args.table)


def _superseded(store: Store, args: Namespace) -> None:
    """List the folders that were published and then replaced, and so may be removed."""
    for folder in store.superseded(before=time.time() - args.days * SECONDS_PER_DAY):
        print(folder)


def _genre_lists(store: Store, feed: DataFrame, every: str | None) -> StreamingQuery:
    if statistics.GENRE_TOTALS not in store:
        site = Site(store)
        statistics.start_genre_lists(
            store, genre_members(site.movies, site.terms), site.ratings
        )
    return statistics.genre_lists_stream(store, feed, every=every)


def _suggestions(store: Store, feed: DataFrame, every: str | None) -> StreamingQuery:
    if recommendations.LIST_DEPTHS not in store:
        with store.commit() as commit:
            recommendations.start_suggestions(commit, Site(store).ratings)
    return recommendations.suggestions_stream(store, feed, every=every)


def _personal_lists(store: Store, feed: DataFrame, every: str | None) -> StreamingQuery:
    site = Site(store)
    if PERSONAL_LISTS not in store:
        recommendations.start_personal_lists(store, site.ratings, site.movies)
    return recommendations.personal_lists_stream(store, feed, site.movies, every=every)


RATING_STREAMS = {
    "movie-statistics": statistics.movie_statistics_stream,
    "monthly-counts": statistics.monthly_counts_stream,
    "genre-lists": _genre_lists,
    "trending": statistics.trending_stream,
    "recent-ratings": activity.recent_ratings_stream,
    "sessions": activity.sessions_stream,
    "suggestions": _suggestions,
    "personal-lists": _personal_lists,
}


def _deliveries(args: Namespace) -> dict[str, str]:
    paths = {kind: path for kind in LINE_FORMATS if (path := getattr(args, f"{kind}s"))}
    if not paths:
        raise SystemExit("give at least one of --movies, --ratings and --tags")
    return paths


def _get_target_store(store: Store, args: Namespace) -> Store | None:
    return (
        Store(store.spark, args.target, args.format, lookup_buckets=args.lookup_buckets)
        if args.target
        else None
    )


def _get_external_table(args: Namespace) -> ExternalTable:
    return ExternalTable(args.source, dict(args.options))


def _option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reeltally", description="Batch and streaming jobs for a film site's data."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Command, *positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        sub.add_argument("store", help="the store's folder")
        for name in positionals:
            sub.add_argument(name)
        common = sub.add_argument_group("storage and output")
        common.add_argument(
            "--format",
            default="parquet",
            help="file format of new tables (default: parquet)",
        )
        common.add_argument(
            "--lookup-buckets",
            type=int,
            metavar="N",
            help="folders per table and lookup key",
        )
        common.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of a result to print (default: 20)",
        )
        return sub

    refresh = command(_refresh)
    refresh.add_argument(
        "--run-id", required=True, help="names this run, for example by its date"
    )
    for sub in (refresh, command(_load)):
        for kind in LINE_FORMATS:
            sub.add_argument(
                f"--{kind}s", metavar="PATH", help=f"a file or folder of {kind} lines"
            )
        sub.add_argument(
            "--on-bad-line",
            choices=[choice.value for choice in load.OnBadLine],
            default="skip-line",
        )

    publish = command(_statistics)
    documents = command(_documents)
    query = command(_query)
    erase = command(_erase, "path")
    outside = command(_publish_externally)
    erase.add_argument("--batch-id", required=True)
    outside.add_argument(
        "tables",
        help="a JSON file with the format and options of each source and target",
    )
    for sub in (publish, erase, outside):
        sub.add_argument(
            "--top",
            type=int,
            default=10,
            help="length of the genre lists (default: 10)",
        )
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--lookup-by", nargs="+", default=[], metavar="COLUMN")
    for sub in (publish, documents, query):
        sub.add_argument(
            "--target", metavar="STORE", help="another store to publish to"
        )
    for sub in (publish, erase, outside, command(_sql, "statement")):
        sub.add_argument(
            "--time-zone",
            default="UTC",
            help="the zone in which months begin (default: UTC)",
        )

    command(_append_tags, "path")
    command(_load_json, "path")
    upsert = command(_upsert, "table", "path")
    upsert.add_argument("--id", required=True, metavar="COLUMN")
    upsert.add_argument(
        "--order-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="decide between rows of one id",
    )
    upsert.add_argument(
        "--batch-id", help="names the batch in the quarantine (default: its checksum)"
    )
    merge = command(_merge, "path")
    merge.add_argument("--into", dest="table", required=True, choices=MERGED_TABLES)
    merge.add_argument("--batch-id", required=True)
    versions = command(_history)
    versions.add_argument("batch_no", type=int)
    versions.add_argument(
        "--merge", metavar="PATH", help="the batch's movie updates, as Parquet"
    )

    watch = command(_watch, "path")
    stream = command(_stream, "path")
    watch.add_argument("--kind", choices=LINE_FORMATS, default="rating")
    stream.add_argument("--job", required=True, choices=RATING_STREAMS)
    people = command(_stream_people, "path")
    documents = command(_stream_documents, "new_tags", "movie_updates")
    for sub in (watch, stream, people, documents):
        sub.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 minute'; without it, catch up and stop",
        )

    command(_show, "table")
    command(_lookup, "table", "column").add_argument("keys", nargs="+")
    command(_search, "text")

    into_store = command(_import)
    out_of_store = command(_export, "table")
    into_store.add_argument("kind", choices=LINE_FORMATS)
    out_of_store.add_argument(
        "--mode", choices=["error", "append", "overwrite"], default="error"
    )
    for sub in (into_store, out_of_store):
        sub.add_argument(
            "source", help="a Spark data source, such as json, jdbc, mongodb or es"
        )
        sub.add_argument("options", nargs="+", type=_option, metavar="NAME=VALUE")

    command(_compact, "table")
    command(_superseded).add_argument(
        "--days", type=float, default=0, help="only those replaced longer ago"
    )
    return parser
