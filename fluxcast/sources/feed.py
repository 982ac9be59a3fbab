"""The live feed: pull payloads (JSON arrays of records) to typed, validated records.

A pull is rejected as a whole when its body is not a JSON array of objects, when any record
has an energy outside the two bands, or (for the store jobs) when any long-band time tag is
not a strict ``yyyy-MM-ddTHH:mm:ssZ`` UTC time. Rejected pulls go to a quarantine with
their reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.functions.scalar import BANDS, LONG_BAND, unit_scale
from fluxcast.operators.series import partitions_for
from fluxcast.session import written

RECORD = T.StructType([
    T.StructField("time_tag", T.StringType()),
    T.StructField("energy", T.StringType()),
    T.StructField("flux", T.DoubleType()),
])
PAYLOAD = T.ArrayType(RECORD)

#: Pulls that a task parses on average; a body holds thousands of records, and one file may hold all pulls.
TASK_PULLS = 8

TIME_TAG_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
TIME_TAG_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def parse_time_tag(tag: str | Column) -> Column:
    """Strict UTC parse: null unless the tag has exactly the form and a valid date and time."""
    t = F.col(tag) if isinstance(tag, str) else tag
    return F.when(t.rlike(TIME_TAG_PATTERN), F.try_to_timestamp(t, F.lit(TIME_TAG_FORMAT)))


def _is_object_array(payload: Column) -> Column:
    """True for a body that is one JSON array of objects and nothing after it."""
    whole = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(T.ArrayType(T.StringType())))
    kinds = F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))
    starts = lambda text, sign: F.ltrim(text, F.lit(" \t\r\n")).startswith(sign)
    return starts(payload, "[") & kinds.isNotNull() & F.forall(kinds, lambda e: starts(e, "{"))


def scan_pulls(pulls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split successful pulls into (records, quarantine).

    records: pull_id, detector_id, pos (0-based), time_tag, energy, flux — one row per array
    element of every valid pull, repeats kept. quarantine: pull_id, detector_id, reason.

    Pulls are dealt out to tasks, parsed and written once to the work folder: both results, and all that is made of
    them, read the parsed records.
    """
    spread = pulls.repartition(partitions_for(pulls.count(), TASK_PULLS), "pull_id")
    ok = spread.filter((F.col("http_status") == 200) & F.col("payload").isNotNull())
    parsed = ok.select("pull_id", "detector_id", "pulled_at",
                       F.from_json("payload", PAYLOAD).alias("_recs"),
                       _is_object_array(F.col("payload")).alias("_shape"))
    bad_energy = F.exists("_recs", lambda r: ~F.coalesce(r["energy"].isin(*BANDS), F.lit(False)))
    reason = (F.when(F.col("_recs").isNull() | ~F.col("_shape"), F.lit("invalid_json"))
              .when(bad_energy, F.lit("unknown_energy")))
    checked = written(parsed.withColumn("reason", reason).drop("_shape"), "parsed-pulls")
    quarantine = checked.filter(F.col("reason").isNotNull()).select("pull_id", "detector_id", "pulled_at", "reason")
    records = checked.filter(F.col("reason").isNull()).select(
        "pull_id", "detector_id", "pulled_at", F.posexplode("_recs").alias("pos", "_r")).select(
        "pull_id", "detector_id", "pulled_at", F.col("pos").cast("int").alias("pos"),
        F.col("_r.time_tag").alias("time_tag"), F.col("_r.energy").alias("energy"),
        F.col("_r.flux").alias("flux"))
    return records, quarantine


def usable_records(pulls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long-band records of usable pulls, with time parsed and flux in the stored unit.

    A usable pull passed ``scan_pulls`` and has a valid time tag on every long-band record;
    a pull with an invalid tag is quarantined whole. Returns (records, quarantine) with
    records: pull_id, detector_id, pulled_at, pos, time, xrsb_flux (repeats kept).
    """
    records, quarantine = scan_pulls(pulls)
    long_band = records.filter(F.col("energy") == LONG_BAND).withColumn("time", parse_time_tag("time_tag"))
    bad_tags = long_band.groupBy("pull_id").agg(F.count_if(F.col("time").isNull()).alias("_bad")) \
        .filter(F.col("_bad") > 0)
    good = long_band.join(bad_tags.select("pull_id"), "pull_id", "left_anti")
    tag_quarantine = long_band.join(bad_tags.select("pull_id"), "pull_id", "left_semi") \
        .select("pull_id", "detector_id", "pulled_at").distinct().withColumn("reason", F.lit("invalid_time_tag"))
    usable = good.select("pull_id", "detector_id", "pulled_at", "pos", "time",
                         unit_scale("flux").alias("xrsb_flux"))
    return usable, quarantine.unionByName(tag_quarantine)


def usable_pulls(pulls: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Successful pulls that were not quarantined, also those without long-band records:
    (pull_id, detector_id, pulled_at), once each."""
    ok = pulls.filter((F.col("http_status") == 200) & F.col("payload").isNotNull())
    return ok.select("pull_id", "detector_id", "pulled_at").distinct().join(
        quarantine.select("pull_id"), "pull_id", "left_anti")


def last_record_per_time(records: DataFrame, keys=("pull_id", "detector_id")) -> DataFrame:
    """One record per key and time: the one latest in its pull (greatest pos)."""
    keys = list(keys)
    cols = [c for c in records.columns if c not in (*keys, "time", "pos")]
    return records.groupBy(*keys, "time").agg(F.max(F.struct("pos", *cols)).alias("_r")) \
        .select(*keys, "time", *[F.col(f"_r.{c}").alias(c) for c in ("pos", *cols)])
