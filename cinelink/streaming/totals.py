"""Genre totals that stay current while catalogue deliveries stream in.

The catalogue and its deliveries are one stream. For each id the state holds the rows that count at
the moment and what they add to each genre: the catalogue's rows until something is delivered, then
the latest delivery, in whatever order they arrive. When another row takes their place, the old
amounts are taken back and the new ones added, so a batch costs as much as it has rows.

Totals are kept apart by size of amount. Taking an amount back then leaves no visible rounding error
beside smaller ones, and a total whose last film goes disappears instead of ending near zero.
"""

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cinelink.functions import finite_amount, json_names
from cinelink.operators.films import valid_film
from cinelink.operators.reports import with_ratio_of_sums
from cinelink.sources.catalogue import CATALOGUE_COLUMNS
from cinelink.sources.folders import file_system
from cinelink.streaming.upsert import newest_table

# Amounts whose binary logarithms fall in the same step of this width share a total.
BAND_WIDTH = 16
# Groups that catalogue rows without an id are spread over; they never change and need no state.
SPREAD = 1024

_PART = ["genre", "measure", "band"]
_TOTALS = "genre string, measure string, band int, amount double, films long"


def _parts(row: DataFrame) -> Column:
    """What a raw catalogue row adds to totals: nothing if validation drops it."""

    def of(genre: Column) -> Column:
        amounts = [(c, finite_amount(c)) for c in ("budget", "revenue")]
        parts = [
            F.struct(genre.alias("genre"), F.lit(c).alias("measure"), F.floor(F.log2(x) / BAND_WIDTH).cast("int").alias("band"), x.alias("amount"))
            for c, x in amounts
        ]
        return F.filter(F.array(*parts), lambda part: part["amount"] > 0)

    return F.when(valid_film(row), F.flatten(F.transform(json_names("genres"), of)))


def _latest_first(version: list) -> tuple:
    """Sorts deliveries [instant, row] so that the one that counts comes first: the latest, and of
    equal ones the smallest in column order, nulls before texts."""
    return -version[0], [(value is not None, value or "") for value in version[1]]


def _update(key: tuple, frames: "Iterator[pd.DataFrame]", state: GroupState) -> "Iterator[pd.DataFrame]":
    """Changes of the totals by new rows of one id."""
    change: dict = defaultdict(lambda: [0.0, 0])

    def add(parts: "list[list]", sign: int) -> None:
        for genre, measure, band, amount, films in parts:
            of = change[genre, measure, band]
            of[0] += sign * amount
            of[1] += sign * films

    without_id = key[1] > 0
    version, held = json.loads(state.get[0]) if state.exists else (None, [])
    add(held, -1)
    rows, latest = [], version
    for frame in frames:
        for text in frame["record"]:
            record = json.loads(text)
            parts = [[*part.values(), 1] for part in record["parts"] or ()]
            if record["at"] is None:
                rows += parts
            elif latest is None or _latest_first([record["at"], record["row"]]) < _latest_first(latest):
                latest, held = [record["at"], record["row"]], parts
    add(held, 1)
    if latest is None:
        add(rows, 1)
    if not without_id:
        if latest is None:
            total: dict = defaultdict(lambda: [0.0, 0])
            for *part, amount, films in [*held, *rows]:
                total[tuple(part)][0] += amount
                total[tuple(part)][1] += films
            held = [[*part, *sums] for part, sums in total.items()]
        state.update((json.dumps([latest, held]),))
    changed = [(*part, *sums) for part, sums in change.items() if sums != [0.0, 0]]
    yield pd.DataFrame(changed, columns=[*_PART, "amount", "films"])


def _add_to_totals(path: str) -> "callable":
    """A ``foreachBatch`` function that adds a batch's changes to the totals after the batch before.

    Each batch writes a table of its own, so one that runs again after a stop starts from the same
    totals. Tables that this query wrote are removed two batches later."""
    written: "dict[int, str]" = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = newest_table(spark, path, batch_id)
        rows = batch if before is None else batch.unionByName(spark.read.schema(_TOTALS).parquet(f"{path}/{before}"))
        totals = rows.groupBy(*_PART).agg(F.sum("amount").alias("amount"), F.sum("films").alias("films")).where("films != 0")
        totals.write.mode("overwrite").parquet(f"{path}/{batch_id}")
        written[batch_id] = f"{path}/{batch_id}"
        for number in [n for n in written if before is not None and n < before]:
            files, place = file_system(spark, written.pop(number))
            files.delete(place, True)

    return write


def genre_totals_query(catalogue: DataFrame, deliveries: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the totals at ``out`` current with the streams ``catalogue`` and ``deliveries``.

    Deliveries without an id are ignored. Of rows that compete for an id, the one counts that
    merging all deliveries into the catalogue would keep."""
    start = catalogue.select(*CATALOGUE_COLUMNS, F.lit(None).cast("long").alias("at"))
    later = deliveries.where("id is not null").select(*CATALOGUE_COLUMNS, F.unix_micros("delivered_at").alias("at"))
    rows = start.unionByName(later)
    row = F.when(F.col("at").isNotNull(), F.array(*CATALOGUE_COLUMNS))
    record = F.to_json(F.struct("at", row.alias("row"), _parts(rows).alias("parts")), {"ignoreNullFields": "false"})
    spread = F.when(F.col("id").isNull(), F.pmod(F.xxhash64(*CATALOGUE_COLUMNS), F.lit(SPREAD)) + 1).otherwise(0)
    # Catalogue rows that validation drops add nothing and have nothing to take back, so they need no state.
    counting = rows.where(F.col("at").isNotNull() | valid_film(rows))
    keyed = counting.select(F.coalesce("id", F.lit("")).alias("id"), spread.cast("int").alias("spread"), record.alias("record"))
    changes = keyed.groupBy("id", "spread").applyInPandasWithState(_update, _TOTALS, "held string", "update", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_add_to_totals(out.rstrip("/")))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def current_genre_totals(spark: SparkSession, path: str) -> DataFrame:
    """One row per genre that has films: genre, sum_budget, sum_revenue and ratio."""
    newest = newest_table(spark, path.rstrip("/"))
    totals = spark.createDataFrame([], _TOTALS) if newest is None else spark.read.schema(_TOTALS).parquet(f"{path.rstrip('/')}/{newest}")
    sums = [F.sum(F.when(F.col("measure") == c, F.col("amount")).otherwise(0.0)).alias(f"sum_{c}") for c in ("budget", "revenue")]
    return with_ratio_of_sums(totals.groupBy("genre").agg(*sums))
