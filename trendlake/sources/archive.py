"""Discovering dump archives on fetched mirror index pages.

An archive link is an anchor whose decoded href ends with exactly ".7z"
(case-sensitive, whole value: ".7Z", ".7z/", ".7z?x=1" and ".7z.torrent"
are not archives).  Its download URL is the page's base URL followed
directly by the href, without URL resolution, and the folder it unpacks
into is the href without the suffix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.html import anchor_hrefs

ARCHIVE_SUFFIX = ".7z"


def extract_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every anchor href of every page: ``page_id, url, pos, href`` in document order."""
    return pages.where(F.col(html).isNotNull()).select(
        "page_id", "url", F.posexplode(anchor_hrefs(html)).alias("_i", "href")
    ).select("page_id", "url", (F.col("_i") + 1).cast("int").alias("pos"), "href")


def archive_links(links: DataFrame, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """Links whose whole href ends with the archive suffix (case-sensitive)."""
    return links.where(F.col("href").endswith(suffix))


def archive_manifest(pages: DataFrame, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """One row per archive link of every page, in document order, repeats kept.

    ``pos`` is the 1-based order among the page's archive links.  Positions
    come from the page's own link list, so no shuffle is needed.
    """
    links = F.filter(anchor_hrefs("html"), lambda h: h.endswith(suffix))
    exploded = pages.where(F.col("html").isNotNull()).select(
        "page_id", "url", "fetched_at", F.posexplode(links).alias("_i", "href"))
    return exploded.select(
        "page_id", (F.col("_i") + 1).cast("int").alias("pos"), "href",
        F.concat(F.col("url"), F.col("href")).alias("archive_url"),
        F.expr(f"left(href, length(href) - {len(suffix)})").alias("dir_name"),
        "url", "fetched_at")


def archive_new_links(pages: DataFrame) -> DataFrame:
    """Per mirror and archive, the earliest fetch listing it (by time, then page id)."""
    links = archive_manifest(pages)
    first = links.groupBy("url", "href").agg(F.min(F.struct("fetched_at", "page_id")).alias("_first"))
    return first.select("url", "href", F.col("_first.page_id").alias("first_page_id"),
                        F.col("_first.fetched_at").alias("first_fetched_at"))


def archive_site_inventory(pages: DataFrame) -> DataFrame:
    """Per archive folder name: mirrors listing it, listings, first and last seen."""
    links = archive_manifest(pages)
    return links.groupBy("dir_name").agg(
        F.count_distinct("url").alias("mirrors"),
        F.count(F.lit(1)).alias("listings"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))
