"""Jobs over the film catalogue alone: validation, typing and per-column views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink import functions as X
from cinelink.operators import films as ops
from cinelink.operators import amount_units, fuzzy, insights, profile, reports, revenue
from cinelink.plans.inputs import catalogue, prepared_films
from cinelink.sources.folders import read_table_folder, replace_table_folder
from cinelink.sources.catalogue import CATALOGUE_COLUMNS
from cinelink.sources.workspace import checkpoint_root, work_dir

# DuckDB statements over the raw tables (views named after them) that state what the
# catalogue jobs return; the test suite compares each job with its statement.
FILM_SOURCE_COLUMNS_SQL = """
SELECT title, genres, production_companies, release_date, budget, revenue, vote_average FROM film_catalogue
"""

CATALOGUE_WITH_RATING_SQL = "SELECT " + ", ".join(
    "vote_average AS rating" if c == "vote_average" else c for c in CATALOGUE_COLUMNS
) + " FROM film_catalogue"

TITLED_ROWS_SQL = "SELECT * FROM film_catalogue WHERE title IS NOT NULL AND trim(title, ' ') <> ''"

LISTED_ROWS_SQL = "SELECT * FROM film_catalogue WHERE genres IS NOT NULL AND production_companies IS NOT NULL"

STRIPPED_TITLES_SQL = r"""
SELECT title, trim(regexp_replace(title, '\([^)]*\)', '', 'g'), ' ') AS title_stripped FROM film_catalogue
"""

LOWERCASE_TITLES_SQL = "SELECT title, lower(title) AS title_lower FROM film_catalogue"

TITLE_KEYS_SQL = r"""
SELECT title, trim(lower(trim(regexp_replace(title, '\([^)]*\)', '', 'g'), ' ')), ' ') AS title_clean
FROM film_catalogue
"""

# The amount a text reads as in DuckDB: a decimal number, or NaN and signed infinities
# when ``special`` is set; ``finite`` keeps finite values >= 0 only.
_NUMBER_RE = r"[ \t\n\r\v\f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\v\f]*"
_SPECIAL_RE = r"[ \t\n\r\v\f]*(NaN|[+-]?Infinity)[ \t\n\r\v\f]*"


def _sql_number(column: str, special: bool = True) -> str:
    readable = f"regexp_full_match({column}, '{_NUMBER_RE}')"
    if special:
        readable += f" OR regexp_full_match({column}, '{_SPECIAL_RE}')"
    return f"(CASE WHEN {readable} THEN TRY_CAST(trim({column}, ' \t\n\r\v\f') AS DOUBLE) END)"


def _sql_finite(column: str) -> str:
    v = _sql_number(column, special=False)
    return f"(CASE WHEN isfinite({v}) AND {v} >= 0 THEN {v} END)"


CAST_AMOUNTS_SQL = f"""
SELECT budget, revenue, {_sql_number("budget")} AS budget_value, {_sql_number("revenue")} AS revenue_value
FROM film_catalogue
"""

GUARDED_RATIO_SQL = f"""
WITH amounts AS (SELECT {_sql_number("budget")} AS budget, {_sql_number("revenue")} AS revenue FROM film_catalogue)
SELECT budget, revenue,
       CASE WHEN isfinite(budget) AND isfinite(revenue) AND budget <> 0 AND revenue <> 0 THEN budget / revenue END AS ratio
FROM amounts
"""

NONNEGATIVE_ROWS_SQL = f"""
SELECT * FROM film_catalogue WHERE {_sql_finite("budget")} IS NOT NULL AND {_sql_finite("revenue")} IS NOT NULL
"""

NONZERO_ROWS_SQL = f"""
SELECT * FROM film_catalogue
WHERE coalesce(isnan({_sql_number("budget")}) OR {_sql_number("budget")} <> 0, false)
   OR coalesce(isnan({_sql_number("revenue")}) OR {_sql_number("revenue")} <> 0, false)
"""

LANGUAGE_RATIO_SQL = f"""
WITH kept AS (
    SELECT original_language, {_sql_finite("budget")} AS budget, {_sql_finite("revenue")} AS revenue
    FROM film_catalogue
    WHERE title IS NOT NULL AND trim(title, ' ') <> ''
      AND genres IS NOT NULL AND production_companies IS NOT NULL
),
valid AS (
    SELECT * FROM kept WHERE budget IS NOT NULL AND revenue IS NOT NULL AND (budget <> 0 OR revenue <> 0)
)
SELECT original_language, sum(budget) AS sum_budget, sum(revenue) AS sum_revenue,
       CASE WHEN sum(revenue) = 0 THEN NULL ELSE sum(budget) / sum(revenue) END AS ratio
FROM valid GROUP BY original_language
"""

RELEASE_YEARS_SQL = r"""
WITH parts AS (
    SELECT release_date,
           CASE WHEN regexp_full_match(release_date, '[ \t\n\r\v\f]*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?[ \t\n\r\v\f]*')
                THEN trim(release_date, ' \t\n\r\v\f') END AS t
    FROM film_catalogue
),
numbers AS (
    SELECT release_date,
           CAST(regexp_extract(t, '^([0-9]{4})', 1) AS INTEGER) AS y,
           coalesce(CAST(nullif(regexp_extract(t, '^[0-9]{4}-([0-9]{1,2})', 1), '') AS INTEGER), 1) AS m,
           coalesce(CAST(nullif(regexp_extract(t, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})$', 1), '') AS INTEGER), 1) AS d
    FROM parts
)
SELECT release_date,
       CAST(CASE WHEN m BETWEEN 1 AND 12
                  AND d BETWEEN 1 AND day(last_day(make_date(y, CASE WHEN m BETWEEN 1 AND 12 THEN m ELSE 1 END, 1)))
                 THEN y END AS INTEGER) AS year
FROM numbers
"""

def _sql_json_text(column: str) -> str:
    """Python-literal list text rewritten as JSON: single-quoted strings double-quoted."""
    return "regexp_replace(" + column + r""", '"([^"]*)"|''([^'']*)''', '"\1\2"', 'g')"""


def _sql_json_array(column: str) -> str:
    return (
        f"CASE WHEN json_valid({column}) THEN CASE json_type({column}) "
        f"WHEN 'OBJECT' THEN '[' || {column} || ']' WHEN 'ARRAY' THEN {column} END END"
    )


def _sql_names(array: str, elements: str) -> str:
    objects = f"coalesce(list_bool_and(list_transform({elements}, lambda e: json_type(e) = 'OBJECT')), true)"
    names = f"list_transform({elements}, lambda e: json_extract_string(e, '$.name'))"
    return f"CASE WHEN {array} IS NOT NULL AND {objects} THEN {names} END"


_DATE_RE = r"[ \t\n\r\v\f]*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?[ \t\n\r\v\f]*"

def prepared_films_cte(source: str = "film_catalogue") -> str:
    """CTEs ending in ``prepared_films``: the preparation rules in DuckDB SQL over ``source``."""
    return (
        """
    base AS (
        SELECT trim(title, ' ') AS title, genres, production_companies, release_date,
               """ + _sql_finite("budget") + """ AS budget, """ + _sql_finite("revenue") + """ AS revenue,
               vote_average AS rating
        FROM """ + source + """
        WHERE title IS NOT NULL AND trim(title, ' ') <> '' AND genres IS NOT NULL AND production_companies IS NOT NULL
    ),
    valid AS (
        SELECT *, """ + _sql_json_text("genres") + """ AS gj, """ + _sql_json_text("production_companies") + """ AS cj,
               CASE WHEN regexp_full_match(release_date, '""" + _DATE_RE + r"""')
                    THEN trim(release_date, ' \t\n\r\v\f') END AS dt
        FROM base WHERE budget IS NOT NULL AND revenue IS NOT NULL AND (budget <> 0 OR revenue <> 0)
    ),
    arrays AS (
        SELECT *, """ + _sql_json_array("gj") + """ AS ga, """ + _sql_json_array("cj") + r""" AS ca,
               CAST(regexp_extract(dt, '^([0-9]{4})', 1) AS INTEGER) AS y,
               coalesce(CAST(nullif(regexp_extract(dt, '^[0-9]{4}-([0-9]{1,2})', 1), '') AS INTEGER), 1) AS m,
               coalesce(CAST(nullif(regexp_extract(dt, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})$', 1), '') AS INTEGER), 1) AS d
        FROM valid
    ),
    elements AS (
        SELECT *, json_extract(ga, '$[*]') AS ge, json_extract(ca, '$[*]') AS ce FROM arrays
    ),
    prepared_films AS (
        SELECT title,
               """ + _sql_names("ga", "ge") + """ AS genres,
               """ + _sql_names("ca", "ce") + r""" AS production_companies,
               release_date, budget, revenue, rating,
               trim(lower(trim(regexp_replace(title, '\([^)]*\)', '', 'g'), ' ')), ' ') AS title_clean,
               CAST(CASE WHEN m BETWEEN 1 AND 12
                          AND d BETWEEN 1 AND day(last_day(make_date(y, CASE WHEN m BETWEEN 1 AND 12 THEN m ELSE 1 END, 1)))
                         THEN y END AS INTEGER) AS year,
               CASE WHEN budget <> 0 AND revenue <> 0 THEN budget / revenue END AS ratio
        FROM elements
    )
    """
    
    )


PREPARED_FILMS_CTE = prepared_films_cte()

PREPARED_FILMS_SQL = "WITH " + PREPARED_FILMS_CTE + "SELECT * FROM prepared_films"

_PREPARED = "WITH " + PREPARED_FILMS_CTE

FILMS_BY_ASCENDING_RATIO_SQL = _PREPARED + "SELECT title, ratio FROM prepared_films ORDER BY ratio ASC NULLS FIRST"

FILMS_WITH_COMPANIES_SQL = _PREPARED + "SELECT * FROM prepared_films WHERE len(production_companies) > 0"

DISTINCT_FILMS_SQL = _PREPARED + "SELECT DISTINCT * FROM prepared_films"

LIST_SIZES_SQL = _PREPARED + """
SELECT title, CAST(len(genres) AS INTEGER) AS n_genres, CAST(len(production_companies) AS INTEGER) AS n_companies
FROM prepared_films
"""

EXPECTED_QUALIFIERS_SQL = _PREPARED + "SELECT title, year, CAST(year AS VARCHAR) || '_film' AS expected FROM prepared_films"

SUSPECT_AMOUNTS_SQL = _PREPARED + """
, flagged AS (
    SELECT title, year, budget, revenue,
           CASE WHEN budget > 0 AND budget < 1000 AND revenue > 0 AND revenue < 1000 THEN 'both'
                WHEN budget > 0 AND budget < 1000 THEN 'budget'
                WHEN revenue > 0 AND revenue < 1000 THEN 'revenue' END AS flag
    FROM prepared_films
)
SELECT * FROM flagged WHERE flag IS NOT NULL
"""

CATALOGUE_GENRE_REPORT_SQL = _PREPARED + """
, exploded AS (SELECT unnest(genres) AS genre, budget, revenue FROM prepared_films WHERE len(genres) > 0)
SELECT genre, sum(budget) AS sum_budget, sum(revenue) AS sum_revenue,
       CASE WHEN sum(revenue) = 0 THEN NULL ELSE sum(budget) / sum(revenue) END AS ratio
FROM exploded GROUP BY genre ORDER BY ratio ASC NULLS FIRST
"""

CLEANED_FILMS_SQL = (
    "WITH " + PREPARED_FILMS_CTE + r"""
SELECT title, genres, production_companies, release_date, budget, revenue, rating,
       trim(lower(trim(regexp_replace(title, '\([^)]*\)', '', 'g'), ' ')), ' ') AS title_clean
FROM valid"""
)


def _raw_list_sql(column: str, select: str) -> str:
    """Read ``column`` of every raw row as a JSON array; ``select`` sees ``arr`` and ``elems``."""
    return f"""
WITH rewritten AS (SELECT {column}, {_sql_json_text(column)} AS j FROM film_catalogue),
arrays AS (SELECT {column}, {_sql_json_array("j")} AS arr FROM rewritten),
parsed AS (SELECT {column}, arr, json_extract(arr, '$[*]') AS elems FROM arrays)
SELECT {column}, {select} FROM parsed"""


_JSON_INT_ID = (
    "CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract_string(e, '$.id') AS INTEGER) END"
)
_OBJECTS = "coalesce(list_bool_and(list_transform(elems, lambda e: json_type(e) = 'OBJECT')), true)"

GENRE_NAMES_SQL = _raw_list_sql("genres", _sql_names("arr", "elems") + " AS genre_names")

PARSED_GENRES_SQL = _raw_list_sql(
    "genres",
    f"CASE WHEN arr IS NOT NULL AND {_OBJECTS} THEN list_transform(elems, lambda e: "
    f"{{'id': {_JSON_INT_ID}, 'name': json_extract_string(e, '$.name')}}) END AS genres_parsed",
)

COMPANY_IDS_SQL = _raw_list_sql(
    "production_companies",
    f"CASE WHEN arr IS NOT NULL AND {_OBJECTS} THEN list_transform(elems, lambda e: {_JSON_INT_ID}) END AS company_ids",
)

REJECT_REASON_SQL = f"""
    CASE WHEN title IS NULL OR trim(title, ' ') = '' THEN 'title'
         WHEN genres IS NULL THEN 'genres'
         WHEN production_companies IS NULL THEN 'production_companies'
         WHEN {_sql_finite("revenue")} IS NULL THEN 'revenue'
         WHEN {_sql_finite("budget")} IS NULL THEN 'budget'
         WHEN {_sql_finite("budget")} = 0 AND {_sql_finite("revenue")} = 0 THEN 'both_zero' END"""

REJECTED_FILMS_SQL = f"SELECT *, {REJECT_REASON_SQL} AS reason FROM film_catalogue WHERE reason IS NOT NULL"

DUPLICATE_IDS_SQL = """
WITH distinct_rows AS (SELECT *, count(*) AS copies FROM film_catalogue GROUP BY ALL)
SELECT id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM distinct_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

def one_edit_pairs_sql(left: str, right: str, out: str) -> str:
    """CTEs pairing the distinct keys ``k`` of ``left`` and ``right`` that are one edit
    apart (both at least 5 code points), into ``out`` (src, dst), through deletion variants."""
    return f"""
{out}_lk AS (SELECT DISTINCT k FROM {left} WHERE k IS NOT NULL AND length(k) >= 5),
{out}_rk AS (SELECT DISTINCT k FROM {right} WHERE k IS NOT NULL AND length(k) >= 5),
{out}_lv AS (
    SELECT k, -1 AS pos, k AS v FROM {out}_lk
    UNION ALL
    SELECT k, p, substring(k, 1, p) || substring(k, p + 2) FROM (SELECT k, unnest(range(length(k))) AS p FROM {out}_lk)
),
{out}_rv AS (
    SELECT k, -1 AS pos, k AS v FROM {out}_rk
    UNION ALL
    SELECT k, p, substring(k, 1, p) || substring(k, p + 2) FROM (SELECT k, unnest(range(length(k))) AS p FROM {out}_rk)
),
{out} AS (
    SELECT DISTINCT a.k AS src, b.k AS dst
    FROM {out}_lv a JOIN {out}_rv b ON a.v = b.v
    WHERE a.k <> b.k AND (a.pos = b.pos OR a.pos = -1 OR b.pos = -1)
)"""


TITLE_CLUSTERS_SQL = (
    "WITH RECURSIVE "
    + PREPARED_FILMS_CTE
    + """,
film_keys AS (SELECT DISTINCT title_clean AS k FROM prepared_films WHERE title_clean IS NOT NULL),"""
    + one_edit_pairs_sql("film_keys", "film_keys", "edges")
    + """,
reach(k, r) AS (
    SELECT k, k FROM film_keys
    UNION
    SELECT reach.k, edges.dst FROM reach JOIN edges ON reach.r = edges.src
)
SELECT k AS title_clean, min(r) AS cluster FROM reach GROUP BY k
"""
)


CATALOGUE_PROFILE_SQL = r"""
WITH long AS (
    SELECT column_name, value FROM film_catalogue
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (""" + ", ".join(CATALOGUE_COLUMNS) + r"""))
)
SELECT column_name,
       count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \t\r\n]*')) AS blanks,
       count(DISTINCT value) AS distinct_values
FROM long GROUP BY column_name
"""


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared films: title, name lists, release date, amounts, rating, title key, year, ratio."""
    return prepared_films(spark, tables_dir)


def distinct_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared films with exact repeated rows removed."""
    return ops.prepare_films(catalogue(spark, tables_dir), distinct=True)


def cleaned_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated rows with typed amounts and title key; lists and date still text."""
    return ops.clean_films(catalogue(spark, tables_dir))


def film_source_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven catalogue columns the film jobs use."""
    return ops.project_columns(catalogue(spark, tables_dir))


def catalogue_with_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with vote_average renamed to rating."""
    return ops.rename_column(catalogue(spark, tables_dir), "vote_average", "rating")


def amount_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget and revenue text beside the numbers they read as."""
    raw = catalogue(spark, tables_dir).select("budget", "revenue")
    return ops.cast_amounts(raw)


def titled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose title is present after trimming spaces."""
    return ops.filter_nonblank(catalogue(spark, tables_dir), "title")


def listed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that carry genre and company list text."""
    return ops.filter_not_null(catalogue(spark, tables_dir))


def nonnegative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose budget and revenue read as finite numbers >= 0."""
    return ops.filter_nonnegative(catalogue(spark, tables_dir))


def nonzero_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows where budget or revenue reads as a non-zero number."""
    return ops.filter_any_nonzero(catalogue(spark, tables_dir))


def films_with_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared films with at least one production company."""
    return reports.filter_nonempty_array(prepared_films(spark, tables_dir), "production_companies")


def films_by_ascending_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and ratio of prepared films, lowest ratio first, nulls first."""
    return reports.sort_asc(prepared_films(spark, tables_dir).select("title", "ratio"))


def stripped_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw title beside the title with bracketed spans removed."""
    raw = catalogue(spark, tables_dir)
    return raw.select("title", X.strip_parentheticals("title").alias("title_stripped"))


def lowercase_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw title beside its lower-case form."""
    raw = catalogue(spark, tables_dir)
    return raw.select("title", X.lowercase("title").alias("title_lower"))


def title_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw title beside the clean title key used for linking."""
    raw = catalogue(spark, tables_dir)
    return raw.select("title", X.title_key("title").alias("title_clean"))


def release_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each release date text beside the year it reads as."""
    raw = catalogue(spark, tables_dir)
    return raw.select("release_date", X.release_year("release_date").alias("year"))


def amount_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget and revenue as numbers and their guarded ratio, per raw row."""
    raw = catalogue(spark, tables_dir)
    amounts = raw.select(X.read_number("budget").alias("budget"), X.read_number("revenue").alias("revenue"))
    return amounts.withColumn("ratio", X.guarded_ratio("budget", "revenue"))


def language_ratio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per original language of kept films: total budget, total revenue and their ratio."""
    raw = catalogue(spark, tables_dir)
    kept = raw.where(ops.valid_film(raw)).select(
        "original_language",
        X.finite_amount("budget").alias("budget"),
        X.finite_amount("revenue").alias("revenue"),
    )
    return reports.ratio_report_by(kept, "original_language")


def parsed_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre list text beside its parsed (id, name) records."""
    raw = catalogue(spark, tables_dir)
    return raw.select("genres", X.parse_json_list("genres").alias("genres_parsed"))


def genre_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre list text beside its list of names."""
    raw = catalogue(spark, tables_dir)
    return ops.json_names(raw.select("genres"), "genres", "genre_names")


def company_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company list text beside the ids of its items."""
    raw = catalogue(spark, tables_dir)
    ids = X.pluck_field(X.parse_json_list("production_companies"), "id")
    return raw.select("production_companies", ids.alias("company_ids"))


def list_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of genres and companies per prepared film; null for a null list."""
    f = prepared_films(spark, tables_dir)
    return f.select("title", _list_size("genres").alias("n_genres"), _list_size("production_companies").alias("n_companies"))


def _list_size(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.size(c))


def expected_qualifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared film with the URL qualifier an article about it would carry."""
    f = prepared_films(spark, tables_dir)
    return f.select("title", "year", X.expected_qualifier("year").alias("expected"))


def catalogue_genre_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre totals over every prepared film, linked or not."""
    return reports.list_dimension_report(prepared_films(spark, tables_dir), "genres", "genre")


def rejected_films(spark: SparkSession, tables_dir: str, quarantine: "str | None" = None) -> DataFrame:
    """Raw rows validation drops, with the first failing rule, written to a quarantine
    table (a Parquet folder, replaced) and read back from it."""
    rejects = ops.film_rejects(catalogue(spark, tables_dir))
    path = quarantine or work_dir(spark, "quarantine") + "/film_rejects"
    replace_table_folder(rejects, path)
    return read_table_folder(spark, path)


def catalogue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, blanks and distinct values of every raw catalogue column."""
    return profile.column_profile(catalogue(spark, tables_dir))


def suspect_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared films whose budget or revenue looks given in millions."""
    return insights.suspect_amount_units(prepared_films(spark, tables_dir))


def films_in_dollars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared films with the amounts given in millions corrected."""
    return amount_units.repair_amount_units(prepared_films(spark, tables_dir))


def title_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean title keys grouped into clusters of single-edit variants."""
    checkpoint_root(spark)
    return fuzzy.variant_clusters(prepared_films(spark, tables_dir), "title_clean")


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue ids on more than one distinct row: records a merge by id would collapse."""
    return profile.repeated_keys(catalogue(spark, tables_dir), "id")


def estimated_revenues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with a budget, each with the revenue that films of like budget suggest."""
    return revenue.estimate_revenue(prepared_films(spark, tables_dir))
