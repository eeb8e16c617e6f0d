"""Applying and reconciling later catalogue deliveries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from cinelink.operators import history, linkage, reconcile
from cinelink.operators import updates as ops
from cinelink.operators.films import prepare_films
from cinelink.plans.films import REJECT_REASON_SQL
from cinelink.plans.inputs import catalogue, prepared_articles, updates
from cinelink.plans.linkage import linked_films_cte
from cinelink.sources.bucketed import store_bucketed
from cinelink.sources.catalogue import CATALOGUE_COLUMNS
from cinelink.sources.folders import read_table_folder, replace_table_folder
from cinelink.sources.workspace import work_dir

# DuckDB statements over the raw tables (views named after them) that state what the
# delivery jobs return; the test suite compares each job with its statement.
_COLS = ", ".join(CATALOGUE_COLUMNS)
_LATEST_CTE = f"""
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY delivered_at DESC, {", ".join(c + " ASC NULLS FIRST" for c in CATALOGUE_COLUMNS)}
        ) AS rn
        FROM catalogue_updates WHERE id IS NOT NULL
    ) WHERE rn = 1
)
"""

MERGED_CATALOGUE_SQL = f"""
WITH {_LATEST_CTE}
SELECT {_COLS} FROM film_catalogue WHERE id IS NULL OR id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT {_COLS} FROM latest
"""

LATEST_UPDATES_SQL = f"WITH {_LATEST_CTE} SELECT {_COLS}, delivered_at FROM latest"

RELINKED_FILMS_SQL = (
    f"WITH {_LATEST_CTE}, merged AS ("
    f"SELECT {_COLS} FROM film_catalogue WHERE id IS NULL OR id NOT IN (SELECT id FROM latest) "
    f"UNION ALL SELECT {_COLS} FROM latest), "
    + linked_films_cte(source="merged")
    + "SELECT * FROM linked"
)

ROWS_WITHOUT_UPDATE_SQL = f"SELECT {_COLS} FROM film_catalogue EXCEPT SELECT {_COLS} FROM catalogue_updates"

SNAPSHOT_DIFF_SQL = f"""
SELECT *, 'left' AS side FROM (SELECT {_COLS} FROM film_catalogue EXCEPT ALL SELECT {_COLS} FROM catalogue_updates)
UNION ALL
SELECT *, 'right' AS side FROM (SELECT {_COLS} FROM catalogue_updates EXCEPT ALL SELECT {_COLS} FROM film_catalogue)
"""

_NULLS_FIRST = ", ".join(f"{c} ASC NULLS FIRST" for c in CATALOGUE_COLUMNS)

RECORD_HISTORY_SQL = f"""
WITH records AS (
    SELECT {_COLS}, delivered_at AS valid_from FROM catalogue_updates WHERE id IS NOT NULL
    UNION ALL SELECT {_COLS}, NULL FROM film_catalogue WHERE id IS NOT NULL
),
versions AS (
    SELECT *, row({_COLS}) AS record FROM records
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY {_NULLS_FIRST}) = 1
),
changed AS (
    SELECT * FROM versions
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT {_COLS}, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to FROM changed
"""

BREAKING_DELIVERIES_SQL = f"""
WITH {_LATEST_CTE}
SELECT id, title, budget, revenue, delivered_at, {REJECT_REASON_SQL} AS reason FROM latest
WHERE reason IS NOT NULL AND id IN (SELECT id FROM film_catalogue WHERE {REJECT_REASON_SQL} IS NULL)
"""


def merged_catalogue_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with the latest delivery per id applied (lazy, not written)."""
    return ops.merge_latest(catalogue(spark, tables_dir), updates(spark, tables_dir))


def merged_catalogue(spark: SparkSession, tables_dir: str, target: "str | None" = None) -> DataFrame:
    """Upsert the deliveries into the catalogue, write the merged catalogue (replacing the
    previous one at ``target``) and read it back."""
    path = target or work_dir(spark, "merged_catalogue") + "/film_catalogue"
    replace_table_folder(merged_catalogue_frame(spark, tables_dir), path)
    return read_table_folder(spark, path)


def rows_without_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalogue rows that no delivered row repeats exactly."""
    delivered = updates(spark, tables_dir).select(*CATALOGUE_COLUMNS)
    return reconcile.except_distinct(catalogue(spark, tables_dir).select(*CATALOGUE_COLUMNS), delivered)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue against deliveries as multisets: surplus rows tagged by side."""
    delivered = updates(spark, tables_dir).select(*CATALOGUE_COLUMNS)
    return reconcile.table_diff(catalogue(spark, tables_dir).select(*CATALOGUE_COLUMNS), delivered)


def relinked_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linkage rerun on the catalogue after the latest deliveries are applied."""
    films = prepare_films(merged_catalogue_frame(spark, tables_dir))
    return linkage.link_records(films, prepared_articles(spark, tables_dir))


def relink_deliveries(
    spark: SparkSession, tables_dir: str, published: str, last_run: datetime.datetime
) -> DataFrame:
    """Bring the linked films published at folder ``published`` up to date with the deliveries
    after ``last_run``, replace them there and read them back."""
    linked = ops.relink_delivered(
        read_table_folder(spark, published), catalogue(spark, tables_dir), updates(spark, tables_dir),
        prepared_articles(spark, tables_dir), last_run,
    )
    replace_table_folder(linked, published)
    return read_table_folder(spark, published)


def catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each catalogue record with the period it was valid."""
    return history.record_versions(catalogue(spark, tables_dir).select(*CATALOGUE_COLUMNS), updates(spark, tables_dir))


# The first of each month for which past reports are reproduced by default.
REPORT_DATES = [datetime.date(2017, month, 1) for month in range(7, 13)] + [datetime.date(2018, month, 1) for month in (1, 2)]


def amounts_as_of(spark: SparkSession, tables_dir: str, report_dates: "list[datetime.date] | None" = None) -> DataFrame:
    """Each record's title, budget and revenue as known on each report date."""
    return history.amounts_as_of(catalogue_history(spark, tables_dir), REPORT_DATES if report_dates is None else report_dates)


def links_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's delivered films, linked from prepared articles that are stored once."""
    stored = store_bucketed(prepared_articles(spark, tables_dir), linkage.KEY, work_dir(spark, "stored_articles"))
    return link_delivered_films(updates(spark, tables_dir), stored)


def link_delivered_films(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """The films of ``deliveries``, day by day, linked from articles stored by title key.

    Articles stay in the buckets they were stored in, so only the deliveries are moved."""
    films = prepare_films(ops.latest_per_day(deliveries, CATALOGUE_COLUMNS), keep=("delivery_date",))
    return linkage.link_records(films, stored, partitions=1, per=("delivery_date",))


def breaking_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that would replace a valid film by a row that validation drops."""
    return history.breaking_deliveries(catalogue(spark, tables_dir), updates(spark, tables_dir))
