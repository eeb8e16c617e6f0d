"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters rows over buckets of a set size by a seeded hash. The second
reads one bucket at a time into memory, puts it in order, shuffles it (Fisher-Yates,
seeded by the bucket), and writes it. Buckets follow each other in the final order, so a
row's shard and place follow from the sizes of the buckets before its own, and shard sizes
differ by one row at most.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cinelink.sources.tables import load_table
from cinelink.sources.workspace import work_dir

BUCKET_BYTES = 16 << 20


def fisher_yates(n: int, seed: int) -> np.ndarray:
    """A uniformly random order of 0..n-1; the same seed gives the same order."""
    order = np.arange(n)
    np.random.Generator(np.random.PCG64(seed)).shuffle(order)
    return order


def write_shuffled_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows of ``docs`` in random order as Parquet folders ``shard=0``, ``shard=1`` and so on.

    Each written row holds the whole input row as the struct ``doc``, so no column can clash,
    and ``slot``, its place in the shard, gapless from 0. The order follows from doc_id, text
    and seed, not from how the rows were stored. Null ids and texts and repeated rows are
    rows like any other; an empty table writes no shard."""
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).alias("bucket")

    place = work_dir(spark, "shards")
    sizes = docs.select(bucket).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, far fewer than documents; written, so that Spark knows its size when it joins.
    sizes.select("bucket", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).write.parquet(place)
    offsets = spark.read.parquet(place)
    rows = offsets.agg(F.sum("n")).first()[0] or 0

    def shuffle(key: tuple, table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, sort_keys=[("doc_id", "ascending"), ("text_hash", "ascending")]))
        table = table.take(fisher_yates(len(table), seed * 1_000_003 + key[0].as_py()))
        return table.select(["bucket", "doc"]).append_column("place", pa.array(np.arange(len(table))))

    scattered = docs.select(bucket, "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("doc"))
    schema = StructType([StructField("bucket", LongType()), scattered.schema["doc"], StructField("place", LongType())])
    shuffled = scattered.groupBy("bucket").applyInArrow(shuffle, schema).join(offsets, "bucket")
    # The first shards hold one row more when the rows don't divide evenly.
    least, more = divmod(rows, shards)
    at, edge = F.col("before") + F.col("place"), more * (least + 1)
    late = at - edge
    shard = F.when(at < edge, F.floor(at / (least + 1))).otherwise(more + F.floor(late / max(1, least)))
    slot = F.when(at < edge, at % (least + 1)).otherwise(late % max(1, least))
    placed = shuffled.select(shard.cast("int").alias("shard"), slot.cast("long").alias("slot"), "doc")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write ``documents`` as 16 shuffled shards and list every row's place, size and checksum as read back."""
    path = target or work_dir(spark, "document_shards")
    docs = load_table(spark, tables_dir, "documents")
    write_shuffled_shards(docs, path)
    schema = StructType([StructField("slot", LongType()), StructField("doc", docs.schema), StructField("shard", IntegerType())])
    text = F.coalesce("doc.text", F.lit(""))
    return spark.read.schema(schema).parquet(path).select(
        "doc.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
