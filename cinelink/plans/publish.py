"""The batch job: read the catalogue CSV and the abstract XML, prepare, link, rank and
publish four tables.

* ``movies``: the 1,000 linked films with the highest ratio, without genres;
* ``movies_all``: every linked film without genres, highest ratio first;
* ``top_genres`` and ``top_production_companies``: totals and ratio per list element.

Prepared films are parsed once and written to a staging table under the target, because
linking reads them twice: to find title keys with many films, and to join. Linked films are
computed once and staged too, which cuts the lineage: the four outputs read that table, so a
lost executor costs a re-read, not a relink. Each target is replaced whole; a rerun after a stop part-way rewrites all four
from one run and needs no cleanup.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelink.operators import reports
from cinelink.operators.articles import prepare_articles
from cinelink.operators.films import prepare_films
from cinelink.operators.linkage import link_records
from cinelink.sources.abstracts import read_abstracts_xml
from cinelink.sources.catalogue import read_catalogue_csv
from cinelink.sources.folders import read_table_folder, replace_table_folder
from cinelink.sources.jdbc import JdbcConnection, write_jdbc
from cinelink.sources.table_sets import publish_table_set
from cinelink.sources.tables import load_table
from cinelink.sources.workspace import work_dir

log = logging.getLogger(__name__)

PUBLISHED_TABLES = ["movies", "movies_all", "top_genres", "top_production_companies"]


def published_frames(linked: DataFrame, ordered: bool = True) -> "dict[str, DataFrame]":
    """The four published tables computed from linked films.

    ``ordered`` sorts movies_all and both reports globally, which Parquet files keep for
    readers; database tables keep no row order, so JDBC targets skip that range shuffle."""
    movies_all = linked.drop("genres")
    return {
        "movies": reports.top_k_by_ratio(linked).drop("genres"),
        "movies_all": reports.sort_desc(movies_all) if ordered else movies_all,
        "top_genres": reports.genre_report(linked, ordered),
        "top_production_companies": reports.company_report(linked, ordered),
    }


def publish_linked_films(
    spark: SparkSession,
    raw_films: DataFrame,
    raw_docs: DataFrame,
    target_dir: str,
    jdbc: "JdbcConnection | None" = None,
    on_written: "Callable[[str], None] | None" = None,
) -> "dict[str, int]":
    """Prepare, link and publish from raw catalogue rows and raw abstract documents, and
    return the stage counts.

    Tables go to Parquet folders ``<target_dir>/<name>``, or to JDBC tables when ``jdbc`` is
    given. ``on_written`` is called with each table name after its write commits."""
    raw_seen, films_seen, docs_seen, linked_seen = (Observation(name) for name in ("raw", "films", "docs", "linked"))
    films = prepare_films(raw_films.observe(raw_seen, F.count(F.lit(1)).alias("n")))
    films = films.observe(films_seen, F.count(F.lit(1)).alias("n"))
    docs = prepare_articles(raw_docs).observe(docs_seen, F.count(F.lit(1)).alias("n"))

    staging = f"{target_dir.rstrip('/')}/_staging"
    replace_table_folder(films, f"{staging}/films")
    films = read_table_folder(spark, f"{staging}/films")
    linked = link_records(films, docs).observe(linked_seen, F.count(F.lit(1)).alias("n"))
    replace_table_folder(linked, f"{staging}/linked")
    counts = {
        "raw_films": raw_seen.get["n"],
        "prepared_films": films_seen.get["n"],
        "prepared_articles": docs_seen.get["n"],
        "linked_films": linked_seen.get["n"],
    }
    log.info(
        "raw films %(raw_films)s, prepared films %(prepared_films)s, prepared articles %(prepared_articles)s, linked films %(linked_films)s",
        counts,
    )

    linked = read_table_folder(spark, f"{staging}/linked")
    for name, frame in published_frames(linked, ordered=jdbc is None).items():
        if jdbc is not None:
            write_jdbc(frame, name, jdbc, mode="overwrite")
        else:
            replace_table_folder(frame, f"{target_dir.rstrip('/')}/{name}")
        log.info("wrote table %s", name)
        if on_written is not None:
            on_written(name)
    return counts


def publish_film_insights(
    spark: SparkSession,
    catalogue_csv: str,
    abstracts_xml: str,
    target_dir: str,
    jdbc: "JdbcConnection | None" = None,
    on_written: "Callable[[str], None] | None" = None,
    split_xml: bool = True,
) -> "dict[str, int]":
    """Run the whole job from the catalogue CSV and the abstract XML; see
    ``publish_linked_films``.

    The dump is one large uncompressed XML file, which Spark's native XML reader gives to a
    single task; ``split_xml`` (the default) reads it as records cut at ``</doc>`` so it
    spreads over every file split. Pass ``False`` for compressed input or a dump whose
    ``doc`` elements nest."""
    raw_films = read_catalogue_csv(spark, catalogue_csv)
    raw_docs = read_abstracts_xml(spark, abstracts_xml, split_records=split_xml)
    return publish_linked_films(spark, raw_films, raw_docs, target_dir, jdbc, on_written)


def publish_from_tables(spark: SparkSession, tables_dir: str, target_dir: str, jdbc: "JdbcConnection | None" = None) -> "dict[str, int]":
    """Run the whole job from ``film_catalogue`` and ``wiki_docs`` kept as Parquet tables."""
    raw_films = load_table(spark, tables_dir, "film_catalogue")
    raw_docs = load_table(spark, tables_dir, "wiki_docs")
    return publish_linked_films(spark, raw_films, raw_docs, target_dir, jdbc)


def publish_as_set(spark: SparkSession, linked: DataFrame, target_dir: str, on_written: "Callable[[str], None] | None" = None) -> None:
    """Publish the four tables of ``linked`` films as one set: until the last of them is written,
    readers (``read_table_set``) see the whole set before it."""
    staging = f"{work_dir(spark, 'publish_as_set')}/linked"
    linked.write.parquet(staging)
    publish_table_set(spark, published_frames(read_table_folder(spark, staging)), target_dir, on_written)


def read_published(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """One published table read back from ``target_dir``."""
    return read_table_folder(spark, f"{target_dir.rstrip('/')}/{name}")


def published_row_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    """(table_name, row_count) of each published table, read back from the target."""
    frames = [
        read_published(spark, target_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in PUBLISHED_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def register_published_views(spark: SparkSession, tables: "dict[str, DataFrame]") -> None:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_published_sql(spark: SparkSession, tables: "dict[str, DataFrame]", sql: str) -> DataFrame:
    """Run a user's SQL over the published tables, registered as views by name."""
    register_published_views(spark, tables)
    return spark.sql(sql)


def published_tables(spark: SparkSession, target_dir: str) -> "dict[str, DataFrame]":
    """The four published Parquet tables under ``target_dir``, by name."""
    return {name: read_published(spark, target_dir, name) for name in PUBLISHED_TABLES}
