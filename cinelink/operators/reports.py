"""Budget and revenue reports, rankings and sorts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.functions import ratio_of_sums

# Ranking parameters of the published movies table: the k films with the highest ratio.
TOP_K = 1000


def explode_list(df: DataFrame, column: str, name: str, carry: "list[str]") -> DataFrame:
    """One row per element of ``column`` (repeats kept, a null element gives a null value),
    carrying ``carry``. Null and empty lists give no row."""
    return df.select(*[F.col(c) for c in carry], F.explode(column).alias(name))


def filter_nonempty_array(df: DataFrame, column: str) -> DataFrame:
    """Rows whose list is non-null with at least one element (null elements count)."""
    return df.where(F.coalesce(F.size(column) > 0, F.lit(False)))


def grouped_sums(df: DataFrame, key: str, budget: str = "budget", revenue: str = "revenue") -> DataFrame:
    """Per ``key``: total budget and total revenue. Partial aggregation combines hot keys map-side."""
    return df.groupBy(key).agg(F.sum(budget).alias("sum_budget"), F.sum(revenue).alias("sum_revenue"))


def with_ratio_of_sums(sums: DataFrame) -> DataFrame:
    """Add ``ratio`` = sum_budget / sum_revenue, null for a zero revenue sum."""
    return sums.withColumn("ratio", ratio_of_sums("sum_budget", "sum_revenue"))


def sort_asc(df: DataFrame, column: str = "ratio") -> DataFrame:
    """Ascending, nulls first."""
    return df.orderBy(F.asc_nulls_first(column))


def sort_desc(df: DataFrame, column: str = "ratio") -> DataFrame:
    """Descending, nulls last."""
    return df.orderBy(F.desc_nulls_last(column))


def list_dimension_report(df: DataFrame, list_column: str, name: str, ordered: bool = True) -> DataFrame:
    """Per element of ``list_column``: ``sum_budget``, ``sum_revenue`` and their ratio.

    Each element of a film's list gets the film's full amounts, so rows need not add up to
    the catalogue totals; repeated elements count again and a null element is its own
    group. Ordered by ratio ascending, nulls first, unless ``ordered`` is false."""
    exploded = df.select(F.explode(list_column).alias(name), "budget", "revenue")
    report = with_ratio_of_sums(grouped_sums(exploded, name)).select(name, "sum_budget", "sum_revenue", "ratio")
    return sort_asc(report) if ordered else report


def genre_report(linked: DataFrame, ordered: bool = True) -> DataFrame:
    """Genre totals and ratio of linked films, lowest ratio first."""
    return list_dimension_report(linked, "genres", "genre", ordered)


def company_report(linked: DataFrame, ordered: bool = True) -> DataFrame:
    """Production company totals and ratio of linked films, lowest ratio first."""
    return list_dimension_report(linked, "production_companies", "production_company", ordered)


def totals_cube(films: DataFrame) -> DataFrame:
    """Totals and ratio for all eight ways to split ``films`` by genre, year and original_language.

    ``by_genre``, ``by_year`` and ``by_language`` tell what a row is split by; null values are a
    group of their own. Where split by genre a film counts once per element of its list, as in
    ``list_dimension_report``, and elsewhere exactly once. All totals come from one aggregation:
    each film gives a row for itself and one per genre."""
    whole = F.array(F.struct(F.lit(False).alias("by_genre"), F.lit(None).cast("string").alias("genre")))
    listed = F.transform(F.coalesce("genres", F.array()), lambda g: F.struct(F.lit(True).alias("by_genre"), g.alias("genre")))
    rows = films.select(F.explode(F.concat(whole, listed)).alias("of"), "year", "original_language", "budget", "revenue").select("of.*", "year", "original_language", "budget", "revenue")
    genre, year, language = [F.col("by_genre"), F.col("genre")], F.col("year"), F.col("original_language")
    splits = [genre, [*genre, year], [*genre, language], [*genre, year, language]]
    totals = rows.groupingSets(splits, *genre, year, language).agg(
        (F.grouping("year") == 0).alias("by_year"), (F.grouping("original_language") == 0).alias("by_language"),
        F.sum("budget").alias("sum_budget"), F.sum("revenue").alias("sum_revenue"),
    )
    return with_ratio_of_sums(totals).select(
        "by_genre", "by_year", "by_language", "genre", "year", "original_language", "sum_budget", "sum_revenue", "ratio"
    )


# The tie-break after the ratio for the published top-k table.
TOP_K_TIEBREAK = ["title", "year", "budget", "revenue", "rating", "url", "production_companies", "abstract", "genres"]


def top_k_by_ratio(linked: DataFrame, k: int = TOP_K, descending: bool = True) -> DataFrame:
    """The ``k`` rows with the highest (or, with ``descending=False``, lowest) ratio.

    Ties at the cut go to the smallest title, then year, budget, revenue, rating, url,
    company list and abstract, nulls first. Sort and limit stay adjacent so Spark plans a
    per-partition top-k and merges k rows per partition, never sorting the whole input."""
    first = F.desc_nulls_last("ratio") if descending else F.asc_nulls_last("ratio")
    ties = [F.asc_nulls_first(c) for c in TOP_K_TIEBREAK if c in linked.columns]
    return linked.orderBy(first, *ties).limit(k)


def ratio_report_by(df: DataFrame, key: str) -> DataFrame:
    """Per ``key`` (null a group): sums and ratio of sums."""
    return with_ratio_of_sums(grouped_sums(df, key)).select(key, "sum_budget", "sum_revenue", "ratio")


def list_dimension_report_by(df: DataFrame, list_column: str, name: str, by: str) -> DataFrame:
    """Per (element of ``list_column``, ``by``): sums and ratio, as ``list_dimension_report``
    but split by a second column, ordered by ``by`` then ratio ascending (nulls first)."""
    exploded = df.select(F.explode(list_column).alias(name), by, "budget", "revenue")
    sums = exploded.groupBy(name, by).agg(F.sum("budget").alias("sum_budget"), F.sum("revenue").alias("sum_revenue"))
    report = with_ratio_of_sums(sums).select(name, by, "sum_budget", "sum_revenue", "ratio")
    return report.orderBy(F.asc_nulls_first(by), F.asc_nulls_first("ratio"))
