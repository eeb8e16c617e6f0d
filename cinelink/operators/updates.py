"""Applying later catalogue deliveries: latest delivery per id wins."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelink.functions import title_key, trim_spaces
from cinelink.operators.films import prepare_films
from cinelink.operators.linkage import KEY, link_records


def latest_order(columns: "list[str]", at: str = "delivered_at") -> Column:
    """A struct whose minimum is the latest delivery; equal instants fall to the smallest
    row in column order (code-point order, nulls first)."""
    return F.struct((-F.unix_micros(F.col(at))).alias("_neg_at"), *[F.col(c) for c in columns])


def latest_per_key(updates: DataFrame, columns: "list[str]", key: str = "id", at: str = "delivered_at") -> DataFrame:
    """One row per non-null ``key``: its latest delivery. A min-aggregate over a struct, so
    each partition combines its own deliveries before the shuffle and no id's history is
    gathered in one place."""
    picked = (
        updates.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(latest_order(columns, at)).alias("_latest"))
    )
    return picked.select(*[F.col(f"_latest.{c}").alias(c) for c in columns], (-F.col("_latest._neg_at")).alias("_micros"))


def latest_per_day(updates: DataFrame, columns: "list[str]", key: str = "id", at: str = "delivered_at") -> DataFrame:
    """The latest delivery of each ``key`` on each day (UTC), as if the other days had none:
    ``delivery_date`` and ``columns``."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(F.col(at)) / 86_400_000_000).cast("int"))
    picked = updates.where(F.col(key).isNotNull()).groupBy(day.alias("delivery_date"), key).agg(F.min(latest_order(columns, at)).alias("_latest"))
    return picked.select("delivery_date", *[F.col(f"_latest.{c}").alias(c) for c in columns])


def merge_latest(catalogue: DataFrame, updates: DataFrame, key: str = "id", at: str = "delivered_at") -> DataFrame:
    """Upsert ``updates`` into ``catalogue`` by ``key``.

    Each delivered id's latest delivery replaces every catalogue row with that id, or is
    added when the id is new. Deliveries with a null id are ignored; catalogue rows whose
    id has no delivery stay as they are, repeats and null ids included."""
    columns = catalogue.columns
    latest = latest_per_key(updates, columns, key, at).select(*columns)
    untouched = catalogue.join(updates.select(key).distinct(), key, "left_anti").select(*columns)
    return untouched.unionByName(latest)


def relink_delivered(
    published: DataFrame, catalogue: DataFrame, updates: DataFrame, articles: DataFrame, last_run: datetime.datetime
) -> DataFrame:
    """The linked films ``published`` at ``last_run``, brought up to date with the deliveries since.

    A film's link depends only on the films and articles of its title key. So the keys that
    newly delivered ids had at ``last_run`` or have now are relinked from the merged catalogue,
    and every other published film stays as it is. The rows equal those of linking the whole
    merged catalogue again."""
    seen = F.col("delivered_at") <= F.lit(last_run)
    changed = updates.where(~seen).select("id").distinct()

    def of_changed(rows: DataFrame) -> DataFrame:
        return rows.join(changed, "id", "left_semi")

    before = merge_latest(of_changed(catalogue), of_changed(updates.where(seen)))
    after = latest_per_key(of_changed(updates), catalogue.columns).select(*catalogue.columns)
    keys = prepare_films(before.unionByName(after)).select(KEY).distinct()

    films = prepare_films(merge_latest(catalogue, updates)).join(keys, KEY, "left_semi")
    relinked = link_records(films, articles.join(keys, KEY, "left_semi"))
    stays = published.withColumn(KEY, title_key(trim_spaces("title"))).join(keys, KEY, "left_anti")
    return stays.select(*relinked.columns).unionByName(relinked)
