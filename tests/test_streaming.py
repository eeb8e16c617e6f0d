"""Streaming jobs over folders that receive files in several deliveries."""

import datetime

from pyspark.sql import functions as F

from cinelink.operators.articles import prepare_articles
from cinelink.operators.updates import latest_per_key
from cinelink.sources.catalogue import CATALOGUE_COLUMNS
from cinelink.streaming import jobs
from cinelink.streaming.upsert import read_upserted
from tests.helpers import rows


def delivery(spark, items):
    """Made-up deliveries: (id, title, day)."""
    data = []
    for id_, title, day in items:
        row = {c: None for c in CATALOGUE_COLUMNS}
        row.update(id=id_, title=title)
        data.append(tuple(row[c] for c in CATALOGUE_COLUMNS) + (datetime.datetime(2017, 7, day),))
    schema = ", ".join(f"{c} string" for c in CATALOGUE_COLUMNS) + ", delivered_at timestamp"
    return spark.createDataFrame(data, schema)


def test_latest_updates_survive_late_rows_and_restarts(spark, scratch):
    src, out, chk = f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk"
    batches = [
        [("1", "v2", 5), ("2", "a", 1)],
        [("1", "v1 late", 3), ("3", "x", 2), (None, "no id", 9)],
        [("1", "v3", 7), ("2", "a", 1)],
    ]
    everything = None
    for i, b in enumerate(batches):
        df = delivery(spark, b)
        everything = df if everything is None else everything.unionByName(df)
        df.coalesce(1).write.mode("overwrite").parquet(f"{src}/part={i}")
        # A fresh query per delivery: each run restarts from the checkpoint.
        stream = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(src)
        jobs.latest_updates_query(stream, out, chk)
    got = read_upserted(spark, out, ["id"])
    expected = latest_per_key(everything, CATALOGUE_COLUMNS + ["delivered_at"]).drop("_micros")
    assert rows(got.select(*CATALOGUE_COLUMNS, "delivered_at")) == rows(expected)
    assert {r.id: r.title for r in got.collect()} == {"1": "v3", "2": "a", "3": "x"}


def test_prepared_articles_stream_writes_each_document_once(spark, scratch, data_dir):
    src, out, chk = f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk"
    docs = spark.read.parquet(f"{data_dir}/odd/wiki_docs.parquet")
    parts = docs.randomSplit([0.5, 0.5], seed=7)
    for i, p in enumerate(parts):
        p.write.mode("overwrite").parquet(f"{src}/part={i}")
        stream = spark.readStream.schema(docs.schema).option("recursiveFileLookup", "true").parquet(src)
        jobs.prepared_articles_query(stream, out, chk)
    # Rerunning with nothing new adds nothing.
    stream = spark.readStream.schema(docs.schema).option("recursiveFileLookup", "true").parquet(src)
    jobs.prepared_articles_query(stream, out, chk)
    assert rows(spark.read.parquet(out)) == rows(prepare_articles(docs))


def test_candidate_counts_stream_matches_batch_counts(spark, scratch, data_dir):
    got = jobs.candidate_counts_stream(spark, f"{data_dir}/sf0.001", out=f"{scratch}/counts")
    docs = prepare_articles(spark.read.parquet(f"{data_dir}/sf0.001/wiki_docs.parquet"))
    expected = docs.groupBy("title_clean", "url_type").agg(F.count(F.lit(1)).alias("docs"))
    assert rows(got) == rows(expected)


def test_candidate_counts_survive_restarts_and_compact(spark, scratch, data_dir):
    from cinelink.streaming.upsert import compact

    src, out, chk = f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk"
    docs = spark.read.parquet(f"{data_dir}/odd/wiki_docs.parquet")
    parts = docs.randomSplit([0.3, 0.3, 0.4], seed=11)
    for i, p in enumerate(parts):
        p.write.mode("overwrite").parquet(f"{src}/part={i}")
        # A fresh query per delivery: each run resumes from the checkpoint and its state.
        stream = spark.readStream.schema(docs.schema).option("recursiveFileLookup", "true").parquet(src)
        jobs.candidate_counts_query(stream, out, chk)
    expected = prepare_articles(docs).groupBy("title_clean", "url_type").agg(F.count(F.lit(1)).alias("docs"))
    got = read_upserted(spark, out, ["title_clean", "url_type"]).select("title_clean", "url_type", "docs")
    assert rows(got) == rows(expected)
    compact(spark, out, ["title_clean", "url_type"], f"{scratch}/snapshot")
    assert rows(spark.read.parquet(f"{scratch}/snapshot").select("title_clean", "url_type", "docs")) == rows(expected)
