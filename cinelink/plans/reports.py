"""Reports and rankings over linked films."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.operators import company_sets, insights, mart, network, profile, reports
from cinelink.operators.films import prepare_films
from cinelink.operators.linkage import LINKED_COLUMNS
from cinelink.plans.inputs import catalogue, prepared_articles, prepared_films
from cinelink.plans.linkage import LINKED_FILMS_CTE, linked_films
from cinelink.plans.publish import publish_from_tables, published_tables, run_published_sql
from cinelink.sources.folders import read_table_folder, replace_table_folder
from cinelink.sources.workspace import work_dir

# An example of what users run over the published views: the published top movies per
# release year, with their total budget and revenue.
PUBLISHED_EXAMPLE_SQL = """
SELECT m.year, COUNT(*) AS films, SUM(m.budget) AS sum_budget, SUM(m.revenue) AS sum_revenue
FROM movies AS m
GROUP BY m.year
ORDER BY m.year
"""

# DuckDB statements over the raw tables (views named after them) for the reports; the
# test suite compares each job with its statement.


def _list_report_sql(column: str, name: str, source: str = "linked", extra_cte: str = "") -> str:
    return (
        "WITH " + LINKED_FILMS_CTE + extra_cte + f""",
exploded AS (SELECT unnest({column}) AS {name}, budget, revenue FROM {source} WHERE len({column}) > 0)
SELECT {name}, sum(budget) AS sum_budget, sum(revenue) AS sum_revenue,
       CASE WHEN sum(revenue) = 0 THEN NULL ELSE sum(budget) / sum(revenue) END AS ratio
FROM exploded GROUP BY {name} ORDER BY ratio ASC NULLS FIRST
"""
    )


GENRES_REPORT_SQL = _list_report_sql("genres", "genre")
COMPANIES_REPORT_SQL = _list_report_sql("production_companies", "production_company")

_PUBLISHED_COLUMNS = "title, budget, year, revenue, rating, ratio, production_companies, url, abstract"

ALL_FILMS_BY_RATIO_SQL = "WITH " + LINKED_FILMS_CTE + f"SELECT {_PUBLISHED_COLUMNS} FROM linked ORDER BY ratio DESC NULLS LAST"

_TOP_ORDER = "ratio DESC NULLS LAST, " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in ["title", "year", "budget", "revenue", "rating", "url", "production_companies", "abstract", "genres"]
)
_TOP_CTE = f""",
top_linked AS (SELECT * FROM linked ORDER BY {_TOP_ORDER} LIMIT 1000)"""

TOP_FILMS_SQL = "WITH " + LINKED_FILMS_CTE + f"SELECT {_PUBLISHED_COLUMNS} FROM linked ORDER BY {_TOP_ORDER} LIMIT 1000"

TOP_FILMS_GENRE_REPORT_SQL = _list_report_sql("genres", "genre", "top_linked", _TOP_CTE)
TOP_FILMS_COMPANY_REPORT_SQL = _list_report_sql("production_companies", "production_company", "top_linked", _TOP_CTE)

LINKED_WITHOUT_GENRES_SQL = "WITH " + LINKED_FILMS_CTE + f"SELECT {_PUBLISHED_COLUMNS} FROM linked"

YEARLY_TOTALS_SQL = (
    "WITH " + LINKED_FILMS_CTE + "SELECT year, sum(budget) AS sum_budget, sum(revenue) AS sum_revenue FROM linked GROUP BY year"
)

LINKED_GENRE_ROWS_SQL = (
    "WITH " + LINKED_FILMS_CTE + "SELECT title, year, unnest(genres) AS genre, budget, revenue FROM linked WHERE len(genres) > 0"
)

PUBLISHED_EXAMPLE_RESULT_SQL = (
    "WITH " + LINKED_FILMS_CTE + _TOP_CTE + f", movies AS (SELECT {_PUBLISHED_COLUMNS} FROM top_linked)" + PUBLISHED_EXAMPLE_SQL
)

STAGE_COUNTS_SQL = (
    "WITH " + LINKED_FILMS_CTE + """
SELECT 'raw_films' AS stage, count(*) AS n FROM film_catalogue
UNION ALL SELECT 'prepared_films', count(*) FROM prepared_films
UNION ALL SELECT 'prepared_articles', count(*) FROM prepared_articles
UNION ALL SELECT 'linked_films', count(*) FROM linked
"""
)

COMPANY_REPORT_BY_YEAR_SQL = (
    "WITH " + LINKED_FILMS_CTE + """,
exploded AS (
    SELECT unnest(production_companies) AS production_company, year, budget, revenue
    FROM linked WHERE len(production_companies) > 0
)
SELECT production_company, year, sum(budget) AS sum_budget, sum(revenue) AS sum_revenue,
       CASE WHEN sum(revenue) = 0 THEN NULL ELSE sum(budget) / sum(revenue) END AS ratio
FROM exploded GROUP BY production_company, year"""
)


def genres_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre of linked films: total budget, total revenue and their ratio, lowest first."""
    return reports.genre_report(linked_films(spark, tables_dir))


def companies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production company of linked films: totals and ratio, lowest first."""
    return reports.company_report(linked_films(spark, tables_dir))


def top_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 linked films with the highest budget-to-revenue ratio (the movies table)."""
    return reports.top_k_by_ratio(linked_films(spark, tables_dir)).drop("genres")


def all_films_by_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every linked film without genres, highest ratio first (the movies_all table)."""
    return reports.sort_desc(linked_films(spark, tables_dir).drop("genres"))


def _published(spark: SparkSession, films: DataFrame, name: str, target: "str | None") -> DataFrame:
    """Replace table ``name`` under ``target`` with ``films`` and read it back, highest ratio first."""
    path = f"{(target or work_dir(spark, 'ranked')).rstrip('/')}/{name}"
    replace_table_folder(films, path)
    return reports.sort_desc(read_table_folder(spark, path))


def write_top_films(spark: SparkSession, tables_dir: str, target: "str | None" = None) -> DataFrame:
    """Replace the movies table with the 1,000 linked films of the highest ratio."""
    return _published(spark, top_films(spark, tables_dir), "movies", target)


def write_all_films(spark: SparkSession, tables_dir: str, target: "str | None" = None) -> DataFrame:
    """Replace the movies_all table with every linked film."""
    return _published(spark, linked_without_genres(spark, tables_dir), "movies_all", target)


def linked_without_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked films without their genre list, as published."""
    return linked_films(spark, tables_dir).drop("genres")


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total budget and revenue of linked films per release year."""
    return reports.grouped_sums(linked_films(spark, tables_dir), "year")


def linked_genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre element of every linked film, with the film's amounts."""
    exploded = reports.explode_list(linked_films(spark, tables_dir), "genres", "genre", ["title", "year", "budget", "revenue"])
    return exploded.select("title", "year", "genre", "budget", "revenue")


def top_films_genre_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre totals over the 1,000 films of the movies table only."""
    return reports.genre_report(reports.top_k_by_ratio(linked_films(spark, tables_dir)))


def top_films_company_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company totals over the 1,000 films of the movies table only."""
    return reports.company_report(reports.top_k_by_ratio(linked_films(spark, tables_dir)))


def genre_ratio_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile ratio of linked films per genre."""
    return insights.ratio_quantiles(linked_films(spark, tables_dir))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each stage: raw films, prepared films, prepared articles, linked films."""
    return profile.stage_counts(
        [
            ("raw_films", catalogue(spark, tables_dir)),
            ("prepared_films", prepared_films(spark, tables_dir)),
            ("prepared_articles", prepared_articles(spark, tables_dir)),
            ("linked_films", linked_films(spark, tables_dir)),
        ]
    )


def central_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production companies scored by how strongly linked films tie them to well-connected partners."""
    return network.company_rank(linked_films(spark, tables_dir))


def company_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of production companies with two or more joint linked films, and their totals."""
    return company_sets.frequent_company_sets(linked_films(spark, tables_dir))


def amounts_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of all prepared films for every combination of genre, year and language."""
    return reports.totals_cube(prepare_films(catalogue(spark, tables_dir), keep=("original_language",)))


def published_sql(
    spark: SparkSession, tables_dir: str, sql: str = PUBLISHED_EXAMPLE_SQL, target: "str | None" = None
) -> DataFrame:
    """Publish the four tables from the input tables (to ``target``, by default a new
    working folder), register them as views by name and run ``sql`` over them."""
    target = target or work_dir(spark, "published")
    publish_from_tables(spark, tables_dir, target)
    return run_published_sql(spark, published_tables(spark, target), sql)


def company_report_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production company and release year of linked films: totals and ratio."""
    return reports.list_dimension_report_by(linked_films(spark, tables_dir), "production_companies", "production_company", "year")


def film_mart(spark: SparkSession, tables_dir: str, target: "str | None" = None) -> DataFrame:
    """Publish linked films, their genres and their companies as three joinable tables under
    ``target``, and return the films put together from them.

    The numbered films are written first, so that all three tables carry the same numbers even
    where Spark computes a lost part again."""
    numbered = f"{work_dir(spark, 'film_mart')}/numbered"
    linked_films(spark, tables_dir).select(F.monotonically_increasing_id().alias("film_id"), "*").write.parquet(numbered)
    base = (target or work_dir(spark, "film_mart")).rstrip("/")
    for name, table in mart.mart_tables(read_table_folder(spark, numbered)).items():
        replace_table_folder(table, f"{base}/{name}")
    films = mart.films_from_mart({name: read_table_folder(spark, f"{base}/{name}") for name in mart.MART_TABLES})
    return films.select("film_id", *LINKED_COLUMNS)
