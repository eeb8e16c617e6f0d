"""Streaming jobs over the delivery folders.

Each source is a folder of Parquet files read as a stream; files already seen are recorded
in the checkpoint, so a restart resumes where it stopped. ``available_now=True`` processes
what is there in as many micro-batches as the rate limit makes and stops, which is how a
scheduled incremental run works; without it the query keeps running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelink.operators.articles import PREPARED_ARTICLE_COLUMNS, prepare_articles
from cinelink.operators.updates import latest_order
from cinelink.plans.articles import PREPARED_ARTICLES_CTE, PREPARED_ARTICLES_SQL
from cinelink.sources.catalogue import CATALOGUE_COLUMNS
from cinelink.sources.folders import is_folder
from cinelink.sources.workspace import work_dir
from cinelink.streaming.alerts import current_alerts, delivery_alerts_query
from cinelink.streaming.totals import current_genre_totals, genre_totals_query
from cinelink.streaming.upsert import read_upserted, upsert_batch

# DuckDB statements over the tables (views named after them) stating what the streams
# hold once every delivery is processed.
PREPARED_ARTICLES_STREAM_SQL = PREPARED_ARTICLES_SQL
CANDIDATE_COUNTS_STREAM_SQL = (
    "WITH " + PREPARED_ARTICLES_CTE + "SELECT title_clean, url_type, count(*) AS docs FROM prepared_articles GROUP BY ALL"
)


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files: int = 64,
    max_bytes: "str | None" = None,
) -> DataFrame:
    """Stream ``<table>.parquet`` of ``folder``, one file or a folder of files (schema taken from them).

    Each micro-batch takes at most ``max_files`` new files, or ``max_bytes`` (e.g. '10g')
    when given, so a backlog is worked off in bounded batches."""
    whole = f"{folder.rstrip('/')}/{table}.parquet"
    folder, pattern = (whole, "*.parquet") if is_folder(spark, whole) else (folder, f"{table}.parquet")
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def latest_updates_query(deliveries: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest delivery per catalogue id.

    The state is a min-aggregate per id over (-delivered_at, row), so a delivery arriving
    after a later one for the same id never replaces it and none is dropped for lateness:
    there is no watermark because no delivery may be discarded. The state store is
    partitioned by id across the cluster."""
    columns = CATALOGUE_COLUMNS + ["delivered_at"]
    agg = (
        deliveries.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(latest_order(CATALOGUE_COLUMNS, "delivered_at")).alias("_latest"), F.max("delivered_at").alias("_at"))
    )
    rows = agg.select(*[F.col(f"_latest.{c}").alias(c) for c in CATALOGUE_COLUMNS], F.col("_at").alias("delivered_at"))
    writer = (
        rows.select(*columns)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch(out, ["id"]))
    )
    return _run(writer, available_now)


def latest_updates(spark: SparkSession, tables_dir: str, out: "str | None" = None) -> DataFrame:
    """Run the latest-delivery stream over ``catalogue_updates`` and read the result table."""
    base = out or work_dir(spark, "latest_updates")
    latest_updates_query(table_stream(spark, tables_dir, "catalogue_updates"), f"{base}/table", f"{base}/_checkpoint")
    return read_upserted(spark, f"{base}/table", ["id"]).select(*CATALOGUE_COLUMNS, "delivered_at")


def prepared_articles_query(docs: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Prepare documents as they arrive and append them to a Parquet folder. The file sink
    commits each batch in its metadata log, so a restart writes each document once."""
    writer = (
        prepare_articles(docs)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def prepared_articles_stream(spark: SparkSession, tables_dir: str, out: "str | None" = None) -> DataFrame:
    """Run the article preparation stream over ``wiki_docs`` and read the folder it wrote."""
    base = out or work_dir(spark, "prepared_articles")
    prepared_articles_query(table_stream(spark, tables_dir, "wiki_docs"), f"{base}/table", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/table").select(*PREPARED_ARTICLE_COLUMNS)


def candidate_counts_query(docs: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running document counts per (title key, qualifier), upserted per key."""
    counts = prepare_articles(docs).groupBy("title_clean", "url_type").agg(F.count(F.lit(1)).alias("docs"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch(out, ["title_clean", "url_type"]))
    )
    return _run(writer, available_now)


def candidate_counts_stream(spark: SparkSession, tables_dir: str, out: "str | None" = None) -> DataFrame:
    """Run the per-key count stream over ``wiki_docs`` and read the current counts."""
    base = out or work_dir(spark, "candidate_counts")
    candidate_counts_query(table_stream(spark, tables_dir, "wiki_docs"), f"{base}/table", f"{base}/_checkpoint")
    return read_upserted(spark, f"{base}/table", ["title_clean", "url_type"]).select("title_clean", "url_type", "docs")


def delivery_alerts(spark: SparkSession, tables_dir: str, out: "str | None" = None) -> DataFrame:
    """Run the alert stream over ``catalogue_updates`` and read the alerts: ids whose budget or
    revenue changed twice within two weeks."""
    base = out or work_dir(spark, "delivery_alerts")
    delivery_alerts_query(table_stream(spark, tables_dir, "catalogue_updates"), f"{base}/table", f"{base}/_checkpoint")
    return current_alerts(read_upserted(spark, f"{base}/table", ["id"]))


def genre_totals(spark: SparkSession, tables_dir: str, out: "str | None" = None) -> DataFrame:
    """Run the genre totals stream over ``film_catalogue`` and ``catalogue_updates`` and read the totals."""
    base = out or work_dir(spark, "genre_totals")
    sources = [table_stream(spark, tables_dir, table) for table in ("film_catalogue", "catalogue_updates")]
    genre_totals_query(*sources, f"{base}/table", f"{base}/_checkpoint")
    return current_genre_totals(spark, f"{base}/table")
