"""Clean a text corpus and pack it for training, in stages.

Each stage takes what the one before kept, is written as Parquet and read again, so a stopped
run loses one stage at most. All but the last return whole documents.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from cinelink.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from cinelink.sources.tables import load_table
from cinelink.sources.workspace import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the severity model, learned from ``labels``, doesn't call toxic."""
    model = toxicity.train_severity(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontamination.without_contaminated(docs, load_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of alike documents; the vocabulary is word_bpe_49k.json in TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over ``documents``; returns what the last one makes."""
    docs = load_table(spark, tables_dir, "documents")
    place = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
