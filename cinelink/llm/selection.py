"""Carry out what a deduplication decided."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelink.sources.workspace import work_dir


def kept_rows(docs: DataFrame, verdicts: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows of ``docs``, whole, that ``verdicts`` keeps or doesn't mention.

    ``keys`` maps the key columns of ``verdicts``, which also has the boolean ``kept``, to
    expressions over ``docs``. Of rows that repeat a key one is left. Verdicts are written,
    so that Spark knows their size when it joins."""
    place = work_dir(docs.sparkSession, "verdicts")
    verdicts.groupBy(*keys).agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("rows")).write.parquet(place)
    decided = docs.sparkSession.read.parquet(place)
    keyed = docs.select(F.struct("*").alias("row"), *(value.alias(f"of_{name}") for name, value in keys.items()))
    same = reduce(and_, (keyed[f"of_{name}"].eqNullSafe(decided[name]) for name in keys))
    left = keyed.join(decided, same, "left").where("stays is null or stays")
    once = left.where("rows is null or rows = 1").select("row")
    repeated = left.where("rows > 1").dropDuplicates(list(keys)).select("row")
    return once.union(repeated).select("row.*")
