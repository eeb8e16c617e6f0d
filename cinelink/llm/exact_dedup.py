"""Exact deduplication with counting quotient filters.

Every partition builds a counting quotient filter of its texts' 64-bit fingerprints: the
high bits (the quotient) name a block, and a block keeps its sorted remainders with a count
each. Blocks of all partitions are shuffled by quotient and merged by sorted remainder,
which loses nothing, so a text copied a billion times travels as one entry per partition.
Only texts whose fingerprint counts more than one are then compared whole.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelink.llm.selection import kept_rows
from cinelink.sources.tables import load_table
from cinelink.sources.workspace import work_dir


def normalised(text: Column) -> Column:
    """Text as it is compared: null is empty, and only A-Z are lower-cased."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_filter(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with the sum of their counts."""
    order = np.argsort(fingerprints, kind="stable")
    keys, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """(fingerprint) of all values of the long column ``fingerprint`` that occur more than once."""
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting = []
        for batch in batches:
            waiting.append(np.asarray(batch.column(0)).view(np.uint64))
            if sum(map(len, waiting)) > len(keys) + 100_000:
                new = np.concatenate(waiting)
                keys, counts = counted_filter(np.concatenate((keys, new)), np.concatenate((counts, np.ones(len(new), np.int64))))
                waiting = []
        new = np.concatenate([np.zeros(0, np.uint64), *waiting])
        keys, counts = counted_filter(np.concatenate((keys, new)), np.concatenate((counts, np.ones(len(new), np.int64))))
        quotients = (keys >> shift).astype(np.int64)
        ends = [*np.flatnonzero(quotients[1:] != quotients[:-1]) + 1, len(keys)] if len(keys) else []
        starts = [0, *ends[:-1]]
        if ends:
            yield pa.record_batch(
                {
                    "quotient": quotients[starts],
                    "remainders": [(keys[a:b] & ((np.uint64(1) << shift) - np.uint64(1))).tobytes() for a, b in zip(starts, ends)],
                    "counts": [counts[a:b].tobytes() for a, b in zip(starts, ends)],
                }
            )

    def merge(block: pd.DataFrame) -> pd.DataFrame:
        remainders = np.frombuffer(b"".join(block["remainders"]), np.uint64)
        keys, counts = counted_filter(remainders, np.frombuffer(b"".join(block["counts"]), np.int64))
        keys = keys[counts > 1] | (np.uint64(block["quotient"].iloc[0]) << shift)
        return pd.DataFrame({"fingerprint": keys.view(np.int64)})

    blocks = fingerprints.select("fingerprint").mapInArrow(build, "quotient long, remainders binary, counts binary")
    return blocks.groupBy("quotient").applyInPandas(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Rows with equal normalised texts form a group; its largest doc_id stays. A null text is
    an empty one. Rows that repeat a doc_id and its text leave one row; a null doc_id stays
    only if its group has no other id. Other columns of ``docs`` are ignored."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    marked = texts.withColumn("fingerprint", F.xxhash64("text"))
    place = work_dir(spark, "exact_duplicates")
    # Written, so that Spark knows its size when it chooses the join.
    repeated_fingerprints(marked, max(4, (4 * parts - 1).bit_length())).write.parquet(f"{place}/repeated")
    repeated = spark.read.parquet(f"{place}/repeated")
    groups = (
        marked.join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    groups.write.parquet(f"{place}/groups")
    found = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(
        spark.read.parquet(f"{place}/groups"), "text_sha256", "left"
    )
    same_row = Window.partitionBy("doc_id", "text_sha256").orderBy("group_size")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    # Dealt out anew, so that the rows of one large group don't meet in one task.
    dealt = found.repartition("doc_id", "text_sha256")
    return dealt.withColumn("copy", F.row_number().over(same_row)).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep_id) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    copied = exact_duplicates(docs).where("group_size > 1")
    keys = {"doc_id": F.col("doc_id"), "text_sha256": F.sha2(normalised(F.col("text")), 256)}
    return kept_rows(docs, copied, keys)


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text of ``documents`` stays."""
    return exact_duplicates(load_table(spark, tables_dir, "documents"))
