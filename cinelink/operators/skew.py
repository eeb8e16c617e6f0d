"""Joins that stay balanced when one key holds a large share of the rows.

``hot_key_buckets`` finds the keys that hold more than an average shuffle partition, in one
pass with a frequent-items sketch, and keeps them as a small table. ``salted_join`` then spreads
each hot key's rows on the heavy side over several buckets, chosen by a hash of the whole row,
and repeats the light side's rows of that key once per bucket. Every other key keeps a single
bucket, so only the hot keys pay for the repetition, and the join output is exactly the
unsalted one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.sources.workspace import work_dir

SALT = "_salt"
# The most items that Spark's frequent-items sketch can track. It also bounds the table of hot
# keys, 16 bytes a row, which is why that table can be broadcast.
MAX_TRACKED = 1_000_000


def hot_key_buckets(df: DataFrame, key: str, partitions: "int | None" = None) -> "DataFrame | None":
    """(hot_key, parts) for the non-null keys with more rows than an average one of ``partitions``
    (by default ``spark.sql.shuffle.partitions``): a hash of the key, and into how many parts to
    split its rows so that each is about as large as that. None when there are no such keys.

    One pass: the row count and a frequent-items sketch (``approx_top_k``, which merges
    across partitions) are one global aggregate. Counts are estimates; a key reported by
    mistake is only salted needlessly, which never changes a join's result."""
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if partitions == 1:
        return None
    tracked = min(MAX_TRACKED, max(10000, 10 * partitions))
    top = F.expr(f"approx_top_k(`{key}`, {min(partitions, tracked)}, {tracked})")
    found = df.where(F.col(key).isNotNull()).agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    sizes = found.select("n", F.explode("top").alias("top")).select(
        F.xxhash64("top.item").alias("hot_key"), F.ceil(F.col("top.count") * F.lit(partitions) / F.col("n")).cast("int").alias("parts")
    )
    place = work_dir(spark, "hot_keys")
    sizes.where("parts > 1").write.parquet(place)
    hot = spark.read.parquet(place)
    return None if hot.isEmpty() else hot


def with_parts(rows: DataFrame, key: str, buckets: "DataFrame | None", name: str) -> DataFrame:
    """``rows`` with the number of parts that the rows of their key are split into as ``name``."""
    if buckets is None:
        return rows.withColumn(name, F.lit(1))
    known = rows.join(F.broadcast(buckets), F.xxhash64(key) == F.col("hot_key"), "left")
    return known.select(*rows.columns, F.coalesce("parts", F.lit(1)).alias(name))


def salted_join(
    light: DataFrame,
    heavy: DataFrame,
    key: str,
    buckets: "DataFrame | None",
    how: str = "inner",
    heavy_first: bool = True,
) -> DataFrame:
    """Equi-join ``light`` (left) and ``heavy`` (right) on ``key`` with the hot keys of
    ``heavy`` split as ``buckets`` says. ``how`` is the join type with ``light`` on
    the left: 'inner', or 'right' to keep unmatched heavy rows. Each heavy row meets each
    matching light row exactly once, in the bucket its hash chose. ``heavy_first`` puts the
    pairs of a heavy row next to each other; where ``light`` has one row per key, nothing repeats."""
    def joined(light: DataFrame, heavy: DataFrame, keys: "list[str]") -> DataFrame:
        # A join holds the rows of a key on its right side in memory and repeats each row on its
        # left side at once, so equal texts of the heavy side stand together and compress well.
        return heavy.join(light, keys) if heavy_first and how == "inner" else light.join(heavy, keys, how)

    if buckets is None:
        return joined(light, heavy, [key])

    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in heavy.columns]), F.col("_parts")).cast("int")
    salted = with_parts(heavy, key, buckets, "_parts").withColumn(SALT, bucket).drop("_parts")
    repeated = with_parts(light, key, buckets, "_parts").withColumn(SALT, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return joined(repeated, salted, [key, SALT]).drop(SALT)
