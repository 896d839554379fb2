"""Jobs that store data: ingestion, publishing, histories and lake maintenance.

Every job takes its storage locations as arguments.  Intermediate results
that several writes share are materialized once as Parquet in a staging
folder the caller provides (on a cluster, under the shared checkpoint
folder), which also cuts the lineage a lost executor would otherwise replay.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from trendlake.functions.dates import HORIZONS, days_in, event_day, parse_day, with_event_date
from trendlake.operators.activity import favorites
from trendlake.operators.feed import (COUNT_COLUMNS, activity_of_days, attach_questions, daily_activity, feed_backfill,
                                       feed_intervals, project_feed, trending_feed)
from trendlake.operators.quality import dedup_votes
from trendlake.operators.ranking import popular_posts_batch, rejected_requests
from trendlake.session import ensure_checkpoint_dir
from trendlake.sources import jdbc, lake, versions, xml_dump

KIND_FILES = {kind: name for name, kind in xml_dump.FILE_KINDS.items()}


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _stage_parsed(spark: SparkSession, lines: DataFrame, staging: str) -> DataFrame:
    """Parse dump lines once and keep the result at ``staging``, split by kind."""
    parsed = xml_dump.parse_lines(lines)
    parsed.write.mode("errorifexists").partitionBy("kind").parquet(staging)
    return spark.read.schema(parsed.schema).parquet(staging)


# Ingestion -------------------------------------------------------------------

def ingest_dump(spark: SparkSession, lines: DataFrame, lake_path: str, staging: str) -> DataFrame:
    """Parse dump lines into posts, votes and comments tables under ``lake_path``.

    Posts are written as one unpartitioned snapshot that fails if it exists;
    votes and comments are appended into one folder per event day; rejected
    record lines go, verbatim, to ``rejected``.  Every stored row carries
    its site.  Returns per file: record lines, parsed and rejected rows.
    A second run fails on the posts write, and with that folder cleared it
    would append every event again; ``ingest_dump_resumable`` is the job to
    use when runs may be repeated or restarted.
    """
    parsed = _stage_parsed(spark, lines, staging)
    lake.write_snapshot(xml_dump.records_of(parsed, "posts", keep_line=False), f"{lake_path}/posts")
    for kind in xml_dump.EVENT_KINDS:
        lake.write_events(xml_dump.records_of(parsed, kind, keep_line=False), f"{lake_path}/{kind}")
    xml_dump.rejected_lines(parsed).write.mode("append").parquet(f"{lake_path}/rejected")
    return _report_every_file(lines, parsed)


def _report_every_file(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Counts per dump file, zeros for a file without record lines."""
    counts = xml_dump.ingest_report(parsed).drop("site", "kind")
    file_name = F.substring_index("file_name", "/", -1)
    kind = F.coalesce(*[F.when(file_name == name, kind) for kind, name in KIND_FILES.items()])
    return (lines.select("file_name").distinct().join(counts, "file_name", "left")
            .select("file_name", xml_dump.site_of("file_name").alias("site"), kind.alias("kind"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("record_lines", "parsed_rows", "rejected_rows")]))


def ingest_dump_files(spark: SparkSession, dump_path: str, lake_path: str, staging: str) -> DataFrame:
    """``ingest_dump`` over unpacked dump files (``<site>/Posts.xml`` and so on) at ``dump_path``."""
    return ingest_dump(spark, xml_dump.read_dump_lines(spark, dump_path), lake_path, staging)


def stored_schema(kind: str) -> StructType:
    """Columns of the table that holds one kind's records; a dump without such records leaves no file to take them from."""
    fields = ["file_name string", "site string", *[f"_{name} {t}" for name, t in xml_dump.FIELDS[kind]]]
    return StructType.fromDDL(", ".join([*fields, "date date"] if kind in xml_dump.EVENT_KINDS else fields))


def ingest_dump_resumable(spark: SparkSession, lines: DataFrame, lake_path: str, staging: str,
                          force: bool = False) -> DataFrame:
    """Ingest dump lines so that repeating or resuming the job changes nothing.

    Each file's records and rejected lines replace those of its earlier versions as
    a whole, all files of a run at the same moment.  Files already ingested are skipped
    unless ``force``, which is for corrected files.  ``staging`` gets a folder for each
    run.  Returns the files ingested by this run with their counts.
    """
    version, manifest = versions.new_version(), f"{lake_path}/manifest"
    done = versions.current_parts(spark, manifest, ["file_name"])
    todo = lines if force or done is None else lines.join(done.select("file_name"), "file_name", "left_anti")
    parsed = _stage_parsed(spark, todo, f"{staging}/{version}")
    for kind in xml_dump.FIELDS:
        versions.write_version(xml_dump.records_of(parsed, kind, keep_line=False, keep_file=True), f"{lake_path}/{kind}", version,
                               ("date",) if kind in xml_dump.EVENT_KINDS else ())
    versions.write_version(xml_dump.rejected_lines(parsed), f"{lake_path}/rejected", version)
    report = _report_every_file(todo, parsed)
    versions.make_current(report, manifest, version)
    made = spark.read.parquet(manifest).where(F.col("version") == version)
    return made.drop("version")


def read_ingested(spark: SparkSession, lake_path: str, kind: str) -> DataFrame:
    """Records of one kind from the current version of every file (``ingest_dump_resumable``)."""
    files = versions.current_parts(spark, f"{lake_path}/manifest", ["file_name"])
    return versions.read_current(spark, f"{lake_path}/{kind}", files, ["file_name"], stored_schema(kind))


def read_rejected(spark: SparkSession, lake_path: str) -> DataFrame:
    """Rejected lines of the current version of every file."""
    files = versions.current_parts(spark, f"{lake_path}/manifest", ["file_name"])
    schema = StructType.fromDDL("file_name string, line_no bigint, line string")
    return versions.read_current(spark, f"{lake_path}/rejected", files, ["file_name"], schema)


def stored_file_counts(spark: SparkSession, lake_path: str) -> DataFrame:
    """Per ingested file: rows held in the stored tables and lines in quarantine (``ingest_dump_resumable``)."""
    files = versions.current_parts(spark, f"{lake_path}/manifest", ["file_name"])
    return xml_dump.count_by_file(files, [read_ingested(spark, lake_path, kind) for kind in xml_dump.FIELDS], read_rejected(spark, lake_path))


# Events and their daily counts -----------------------------------------------

# Columns of the stored counts.
DAILY_COUNTS = StructType([StructField(name, LongType()) for name in ("_PostId", "favorites", "comments")]).add("day", DateType())


def load_events(spark: SparkSession, votes: DataFrame, comments: DataFrame, lake_path: str, name: str) -> None:
    """Add a delivery of events to the lake and to the stored counts per post and day.

    Only the days that the delivery touches get new counts: their stored ones plus
    its own, so no event is read twice, late ones included.  Events and counts become
    visible together.  A delivery whose ``name`` was loaded before changes nothing.
    """
    manifest, version = f"{lake_path}/manifest", versions.new_version()
    days = versions.current_parts(spark, manifest, ["day"])
    if days is not None and not spark.read.parquet(manifest).where(F.col("name") == name).isEmpty():
        return
    for kind, events in (("votes", votes), ("comments", comments)):
        versions.write_version(with_event_date(events), f"{lake_path}/{kind}", version, ("date",))
    ensure_checkpoint_dir(spark)
    added = daily_activity(votes, comments).select(*DAILY_COUNTS.names).checkpoint()
    touched = [r[0] for r in added.select("day").distinct().collect()]
    before = versions.read_current(spark, f"{lake_path}/daily_counts", days, ["day"], DAILY_COUNTS).where(F.col("day").isin(touched))
    renewed = before.unionByName(added).groupBy("_PostId", "day").agg(F.sum("favorites").alias("favorites"), F.sum("comments").alias("comments"))
    versions.write_version(renewed, f"{lake_path}/daily_counts", version, ("day",))
    # A delivery without dated events still gets a row.
    versions.make_current(spark.createDataFrame([(d, name) for d in [*touched, None]], "day date, name string"), manifest, version)


def loaded_events(spark: SparkSession, lake_path: str, kind: str, schema: StructType) -> DataFrame:
    """Votes or comments of all deliveries, with the columns of ``schema`` and ``date``."""
    loads = [r[0] for r in spark.read.parquet(f"{lake_path}/manifest").select("version").distinct().collect()]
    dated = StructType([f for f in schema.fields if f.name != "date"]).add("date", "date")
    return versions.read_versions(spark, f"{lake_path}/{kind}", loads, dated).drop("version")


def stored_daily_counts(spark: SparkSession, lake_path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Favorites and comments per post and day of ``[first, last]``; only these days' folders are read."""
    days = versions.current_parts(spark, f"{lake_path}/manifest", ["day"]).where(F.col("day").between(F.lit(first), F.lit(last)))
    return versions.read_current(spark, f"{lake_path}/daily_counts", days, ["day"], DAILY_COUNTS).where(
        F.col("day").between(F.lit(first), F.lit(last)))


# Publishing ------------------------------------------------------------------

def refresh_feed(spark: SparkSession, lake_path: str, posts_path: str, as_of: str | dt.date, url: str, table: str,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """The daily job: build the feed for ``as_of`` and replace the served table.

    The date is validated before anything is read or written, so a bad date
    leaves the served table as it was.  The feed adds up the stored counts of 28 days
    (``load_events``) and reads no events.  Returns the served table as read back.
    """
    day = parse_day(as_of)
    counts = stored_daily_counts(spark, lake_path, day - dt.timedelta(days=max(HORIZONS) - 1), day)
    feed = project_feed(attach_questions(activity_of_days(counts, day), spark.read.parquet(posts_path)))
    jdbc.publish_feed(feed, url, table, properties)
    return jdbc.read_published(spark, url, table, properties)


def answer_requests(feed: DataFrame, requests: DataFrame, posts: DataFrame, rejected_path: str, k: int = 10) -> DataFrame:
    """Answer all requests; those with an unknown or missing metric are listed at ``rejected_path``."""
    rejected_requests(requests).write.mode("errorifexists").parquet(rejected_path)
    return popular_posts_batch(feed, requests, k, posts=posts)


def site_feeds(votes: DataFrame, comments: DataFrame, posts: DataFrame, as_of: dt.date) -> DataFrame:
    """The trending feed of every site at once.

    Ids are local to a site, so posts are counted and joined by site and id together.
    """
    def with_site(df: DataFrame, name: str) -> DataFrame:
        key = F.struct("site", F.col(name).alias("id"))
        return df.withColumn(name, F.when(F.col(name).isNotNull(), key))

    feed = trending_feed(with_site(votes, "_PostId"), with_site(comments, "_PostId"), with_site(posts, "_Id"), as_of)
    return feed.select("_PostId.site", F.col("_PostId.id").alias("_PostId"), *[c for c in feed.columns if c != "_PostId"])


def multi_site_feed(spark: SparkSession, dump_path: str, lake_path: str, staging: str,
                    served_path: str, as_of: str | dt.date) -> DataFrame:
    """Ingest all sites' dump files, then serve the feed of every site for one date.

    The feed is built from the stored tables, of whose event folders only the
    last 28 days are read.  It becomes current for all sites at the same moment.  A
    rerun ingests only new files and leaves the same feed.
    """
    day = parse_day(as_of)
    ingest_dump_resumable(spark, xml_dump.read_dump_lines(spark, dump_path), lake_path, staging)
    feed = site_feeds(*(read_ingested(spark, lake_path, kind) for kind in ("votes", "comments", "posts")), day)
    write_feed_history(feed, served_path, [day])
    return read_feed_history(spark, served_path, day, day, feed.schema)


# Histories -------------------------------------------------------------------

def write_feed_history(feed: DataFrame, path: str, dates: list[dt.date]) -> None:
    """Make ``feed`` the stored feed of ``dates``, leaving all other dates as they are.

    Rows go beside older versions of their date (``date=<day>/version=<run>``).
    Only then ``_current`` gets a row per date, which makes the new version
    the one that ``read_feed_history`` returns.  So a run stopped at any point
    changes nothing, and a date whose feed is now empty shows no old rows.
    """
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (feed.withColumn("version", F.lit(version)).hint("rebalance", "date")
     .write.mode("append").partitionBy("date", "version").parquet(path))
    (feed.sparkSession.createDataFrame([(d, version) for d in dates], "date date, version string").coalesce(1)
     .write.mode("append").parquet(f"{path}/_current"))


def _current_versions(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """The current version of each stored date in ``[first, last]``."""
    found = (spark.read.parquet(f"{path}/_current") if _exists(spark, f"{path}/_current")
             else spark.createDataFrame([], "date date, version string"))
    return (found.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
            .groupBy("date").agg(F.max("version").alias("version")))


def read_feed_history(spark: SparkSession, path: str, first: dt.date, last: dt.date, schema: StructType,
                      current: DataFrame | None = None) -> DataFrame:
    """Stored feeds of ``[first, last]``, with the columns of ``schema``; dates never stored give no rows.

    ``current`` (``date, version``) asks for these versions instead of the latest ones.
    """
    current = _current_versions(spark, path, first, last) if current is None else current
    if current.isEmpty():
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields, StructField("version", StringType())])).parquet(path)
    return (stored.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
            .join(current, ["date", "version"], "left_semi").select(*schema.names))


def feed_history_folder(spark: SparkSession, votes: DataFrame, comments: DataFrame, posts: DataFrame,
                        start: str | dt.date, end: str | dt.date, path: str) -> DataFrame:
    """Write the feeds of ``[start, end]`` by as-of date; report rows per date."""
    first, last = parse_day(start), parse_day(end)
    feed = feed_backfill(votes, comments, posts, first, last)
    write_feed_history(feed, path, days_in(first, last))
    return (read_feed_history(spark, path, first, last, feed.schema)
            .groupBy("date").agg(F.count(F.lit(1)).alias("feed_rows"),
                                 F.sum("num_favorites_28d").cast("bigint").alias("favorites_28d")))


def daily_catchup(spark: SparkSession, votes: DataFrame, comments: DataFrame, posts: DataFrame,
                  start: str | dt.date, end: str | dt.date, path: str,
                  recompute: tuple[dt.date, ...] = ()) -> DataFrame:
    """Fill every missing as-of date of ``[start, end]`` into a dated feed history.

    Missing dates (plus any in ``recompute``), and no others, are built in one
    backfill job.  A date counts as complete once its rows are committed, so
    a run stopped at any point can simply be started again.  Returns the
    history for the range.
    """
    first, last = parse_day(start), parse_day(end)
    done = {r.date for r in _current_versions(spark, path, first, last).collect()} - set(recompute)
    wanted = [d for d in days_in(first, last) if d not in done]
    if wanted:
        write_feed_history(feed_backfill(votes, comments, posts, min(wanted), max(wanted), wanted), path, wanted)
    return read_feed_history(spark, path, first, last, feed_backfill(votes, comments, posts, first, last).schema)


def repair_feed_history(spark: SparkSession, votes: DataFrame, comments: DataFrame, posts: DataFrame,
                        late_votes: DataFrame, late_comments: DataFrame,
                        start: str | dt.date, end: str | dt.date, path: str) -> DataFrame:
    """Correct the stored feeds of ``[start, end]`` after late events; return added and changed rows.

    ``votes`` and ``comments`` hold all events, the late ones included.  An event
    counts in the feeds of its own day and the 27 after it, so only these dates are
    computed and replaced.  Both versions of a date stay stored, and the result
    compares them: a repair that finds nothing new returns nothing.
    """
    first, last = parse_day(start), parse_day(end)
    days = (favorites(late_votes).select(event_day("_CreationDate").alias("day"))
            .unionByName(late_comments.select(event_day("_CreationDate").alias("day"))))
    reach = F.sequence("day", F.date_add("day", max(HORIZONS) - 1))
    touched = days.where(F.col("day").between(F.date_sub(F.lit(first), max(HORIZONS) - 1), F.lit(last))).distinct()
    wanted = sorted({r[0] for r in touched.select(F.explode(reach)).distinct().collect()} & set(days_in(first, last)))
    feed = feed_backfill(votes, comments, posts, first, last, wanted or None)
    before = spark.createDataFrame(_current_versions(spark, path, first, last).where(F.col("date").isin(wanted)).collect(),
                                   "date date, version string")
    if wanted:
        write_feed_history(feed, path, wanted)
    now = _current_versions(spark, path, first, last).where(F.col("date").isin(wanted))
    old = read_feed_history(spark, path, first, last, feed.schema, before).select(
        "_PostId", "date", F.struct(*COUNT_COLUMNS).alias("_old"))
    new = read_feed_history(spark, path, first, last, feed.schema, now)
    return (new.join(old, ["_PostId", "date"], "left")
            .where(F.col("_old").isNull() | ~F.struct(*COUNT_COLUMNS).eqNullSafe(F.col("_old")))
            .select("_PostId", "date", F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change"), *COUNT_COLUMNS))


def store_feed_intervals(spark: SparkSession, votes: DataFrame, comments: DataFrame, posts: DataFrame,
                         start: str | dt.date, end: str | dt.date, path: str) -> DataFrame:
    """Store the feeds of a range compactly: counts per run of days, title, body and tags once per question.

    Returns the stored intervals; ``feed_from_intervals`` gives the whole feed of any day.
    """
    (feed_intervals(votes, comments, posts, start, end).sortWithinPartitions("valid_from")
     .write.mode("errorifexists").parquet(f"{path}/intervals"))
    stored = spark.read.parquet(f"{path}/intervals")
    details = ["_Id", "_PostTypeId", "_Title", "_Body", "_CommentCount", "_FavoriteCount", "_Tags"]
    (posts.select(*details).join(stored.select(F.col("_PostId").alias("_Id")).distinct(), "_Id", "left_semi")
     .write.mode("errorifexists").parquet(f"{path}/questions"))
    return stored


def feed_from_intervals(spark: SparkSession, path: str, as_of: str | dt.date) -> DataFrame:
    """The trending feed of one day from what ``store_feed_intervals`` stored."""
    day = F.lit(parse_day(as_of))
    active = spark.read.parquet(f"{path}/intervals").where((F.col("valid_from") <= day) & (F.col("valid_to") >= day))
    return project_feed(attach_questions(active.withColumn("date", day), spark.read.parquet(f"{path}/questions")))


# Lake maintenance ------------------------------------------------------------

def store_events_by_day(events: DataFrame, path: str) -> None:
    """Append events into one folder per event day."""
    lake.write_events(events, path, mode="append")


def store_votes(votes: DataFrame, path: str) -> None:
    """Store votes by day in a form that single days can be replaced in (``replace_repeated_votes``)."""
    version, dated = versions.new_version(), with_event_date(votes)
    versions.write_version(dated, f"{path}/rows", version, ("date",))
    versions.make_current(dated.select("date").distinct(), f"{path}/manifest", version)


def read_votes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored votes, each day as it was last written."""
    days = versions.current_parts(spark, f"{path}/manifest", ["date"])
    dated = StructType([f for f in schema.fields if f.name != "date"]).add("date", "date")
    return versions.read_current(spark, f"{path}/rows", days, ["date"], dated)


def replace_repeated_votes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Keep one row per vote id in the stored votes, rewriting only days that hold a repeated one; return all votes."""
    stored = read_votes(spark, path, schema)
    repeated = stored.groupBy("_Id").count().where("count > 1")
    days = spark.createDataFrame(stored.join(repeated, "_Id", "left_semi").select("date").distinct().collect(), "date date")
    if not days.isEmpty():
        affected = stored.join(days.withColumnRenamed("date", "_day"), F.col("date").eqNullSafe(F.col("_day")), "left_semi")
        version = versions.new_version()
        versions.write_version(with_event_date(dedup_votes(affected.drop("date"))), f"{path}/rows", version, ("date",))
        versions.make_current(days, f"{path}/manifest", version)
    return read_votes(spark, path, schema).select(*schema.names)


def rewrite_days_deduplicated(spark: SparkSession, path: str, days: list[dt.date]) -> None:
    """Replace the chosen day folders of stored votes with one row per vote id.

    The rows of those days are read, reduced by ``dedup_votes`` and staged
    by a checkpoint before being written back over the same folders, since
    Spark cannot overwrite a table it is reading.
    """
    stored = lake.read_events(spark, path).where(F.col("date").isin(days))
    ensure_checkpoint_dir(spark)
    fixed = dedup_votes(stored.drop("date")).checkpoint()
    lake.overwrite_days(fixed, path)


def posts_snapshot_upsert(spark: SparkSession, snapshot_path: str, update: DataFrame) -> DataFrame:
    """Merge ``update`` into the stored snapshot by post id and store the result."""
    return lake.replace_snapshot(lake.upsert_snapshot(lake.read_snapshot(spark, snapshot_path), update), snapshot_path)
