"""Archive discovery in fetched directory listings.

Whole-mission archive names have the form
``sci_xrs-l2-avg1m_<code>_s<yyyymmdd>_e<yyyymmdd>_v<digits and hyphens>.nc``; the platform
code comes from the platforms table. Matching is case-sensitive and runs over the raw HTML.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File-name prefix of the one-minute averaged long-band archives.
ARCHIVE_PREFIX = "sci_xrs-l2-avg1m_"


def archive_pattern(code: Column) -> Column:
    """The per-platform name pattern; the code is quoted so it matches literally."""
    return F.concat(F.lit(re.escape(ARCHIVE_PREFIX)), F.lit("\\Q"), code, F.lit("\\E"),
                    F.lit(r"_s\d{8}_e\d{8}_v[\d\-]+\.nc"))


def archive_matches(listings: DataFrame, platforms: DataFrame) -> DataFrame:
    """Every non-overlapping match of the platform's archive pattern in each listing, left to
    right: listing_id, platform_id, url, pos (0-based), archive_name."""
    joined = listings.join(platforms.select("platform_id", "code"), "platform_id")
    found = joined.select(
        "listing_id", "platform_id", "url",
        F.posexplode_outer(F.regexp_extract_all("html", archive_pattern(F.col("code")), F.lit(0)))
        .alias("pos", "archive_name"))
    return found


def first_archive(listings: DataFrame, platforms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(found, errors): the first match in page order per listing, and the listings with none."""
    m = archive_matches(listings, platforms)
    found = m.filter(F.col("archive_name").isNotNull()).groupBy("listing_id", "platform_id", "url").agg(
        F.min_by("archive_name", "pos").alias("archive_name"))
    found = found.select("listing_id", "platform_id", "archive_name",
                         F.concat("url", "archive_name").alias("archive_url"))
    errors = listings.join(found.select("listing_id"), "listing_id", "left_anti").select(
        "listing_id", "platform_id", "url", F.lit("no_archive").alias("reason"))
    return found, errors


def newest_archive_pick(listings: DataFrame, platforms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(found, errors): per listing the match with the latest end date; ties go to the
    greater version (integer fields split on hyphens), then to the earlier position."""
    m = archive_matches(listings, platforms).filter(F.col("archive_name").isNotNull())
    end = F.regexp_extract("archive_name", r"_e(\d{8})_v", 1)
    version = F.regexp_extract("archive_name", r"_v([\d\-]+)\.nc$", 1)
    fields = F.transform(F.split(version, "-"), lambda s: s.try_cast("decimal(38,0)"))
    ranked = m.select("listing_id", "platform_id", "url", "archive_name", "pos",
                      F.to_date(end, "yyyyMMdd").alias("end_date"), fields.alias("_ver"))
    best = ranked.groupBy("listing_id", "platform_id", "url").agg(
        F.max(F.struct("end_date", "_ver", (-F.col("pos")).alias("_neg_pos"), "archive_name")).alias("_b"))
    found = best.select("listing_id", "platform_id", F.col("_b.archive_name").alias("archive_name"),
                        F.col("_b.end_date").alias("end_date"),
                        F.concat("url", F.col("_b.archive_name")).alias("archive_url"))
    errors = listings.join(found.select("listing_id"), "listing_id", "left_anti").select(
        "listing_id", "platform_id", "url", F.lit("no_archive").alias("reason"))
    return found, errors
