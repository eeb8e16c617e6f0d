"""Tables stored in buckets of a key, which joins and aggregations on that key read in place."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.operators.skew import hot_key_buckets, with_parts


def store_bucketed(df: DataFrame, key: str, path: str, buckets: "int | None" = None) -> DataFrame:
    """Write ``df`` to ``path`` in buckets of ``key``, sorted by it, and read it back.

    There are as many buckets as shuffle partitions unless ``buckets`` says otherwise; a join
    with fewer partitions than that keeps them, one with more may deal the table out anew.
    Each bucket is written as one file, or as several where a key holds many rows."""
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = with_parts(df, key, hot_key_buckets(df.select(key), key, buckets), "_parts")
    part = F.pmod(F.xxhash64(*df.columns), F.col("_parts"))
    dealt = parts.repartition(buckets, F.pmod(F.hash(key), F.lit(buckets)), part).select(*df.columns)
    name = f"bucketed_{uuid.uuid4().hex}"
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def open_bucketed(spark: SparkSession, path: str, schema: str, key: str, buckets: int) -> DataFrame:
    """Read a table that another session stored at ``path`` with these buckets."""
    name = f"bucketed_{uuid.uuid4().hex}"
    place = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(name)
