"""What deliveries did to catalogue records, and what they are about to break."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelink.functions import read_number
from cinelink.operators.films import reject_reason, valid_film
from cinelink.operators.updates import latest_per_key


def record_versions(catalogue: DataFrame, updates: DataFrame, key: str = "id", at: str = "delivered_at") -> DataFrame:
    """Every version of each record with a non-null ``key``: its columns, ``valid_from`` and ``valid_to``.

    The catalogue's row is the first version, valid from null; each later instant of ``at``
    brings another unless it repeats the one before. Of rows that compete for one version the
    smallest in column order wins, nulls first. Repeated deliveries are combined before the
    shuffle; the window then sorts one record's versions, spilling where there are many."""
    record = F.struct(*[F.col(c) for c in catalogue.columns]).alias("record")
    first = catalogue.select(key, F.lit(None).cast("timestamp").alias("valid_from"), record)
    rows = first.unionByName(updates.select(key, F.col(at).alias("valid_from"), record)).where(F.col(key).isNotNull())
    versions = rows.groupBy(key, "valid_from").agg(F.min("record").alias("record"))
    in_time = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    changed = versions.withColumn("_before", F.lag("record").over(in_time)).where(~F.col("record").eqNullSafe(F.col("_before")))
    return changed.select("record.*", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def amounts_as_of(versions: DataFrame, dates: "list[datetime.date]", key: str = "id") -> DataFrame:
    """What ``versions`` (from ``record_versions``) said at the start (UTC) of each of ``dates``:
    report_date, ``key``, title, budget and revenue, the amounts as numbers.

    A version is repeated once per date in its period, which is as many rows as are returned,
    so dates meet versions without a join."""
    days = F.lit(sorted(set(dates))) if dates else F.array().cast("array<date>")

    def valid(day: Column) -> Column:
        start = F.unix_date(day).cast("bigint") * 86_400_000_000
        begun = F.col("valid_from").isNull() | (F.unix_micros("valid_from") <= start)
        return begun & (F.col("valid_to").isNull() | (F.unix_micros("valid_to") > start))

    rows = versions.select(F.explode(F.filter(days, valid)).alias("report_date"), key, "title", "budget", "revenue")
    return rows.withColumns({c: read_number(c) for c in ("budget", "revenue")})


def breaking_deliveries(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """The latest delivery of each id whose valid catalogue film it would replace by a row that
    validation drops, with the first check it fails as ``reason``."""
    latest = latest_per_key(updates, catalogue.columns)
    broken = latest.withColumn("reason", reject_reason(latest)).where("reason IS NOT NULL")
    valid = catalogue.where(valid_film(catalogue)).select("id").distinct()
    return broken.join(valid, "id", "left_semi").select(
        "id", "title", "budget", "revenue", F.timestamp_micros("_micros").alias("delivered_at"), "reason"
    )
