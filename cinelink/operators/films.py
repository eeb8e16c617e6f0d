"""Validation and preparation of raw catalogue rows.

A raw row is kept when, in this order of checks:

1. ``title`` is non-null and non-empty after trimming U+0020 spaces,
2. ``genres`` and 3. ``production_companies`` carry text (any text: parsing comes later),
4. ``revenue`` and 5. ``budget`` each read as a finite number >= 0,
6. not both amounts are zero.

Repeated rows are kept unless the caller asks for distinct rows. Every step is one
``select`` or ``where`` over Catalyst expressions, so preparation needs no shuffle and
its filters and column pruning reach the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelink.functions import (
    finite_amount,
    guarded_ratio,
    parse_json_list,
    pluck_field,
    read_number,
    release_year,
    title_key,
    trim_spaces,
)

# The seven catalogue columns the film jobs use.
FILM_SOURCE_COLUMNS = ["title", "genres", "production_companies", "release_date", "budget", "revenue", "vote_average"]

# Columns of a prepared film, in order.
PREPARED_FILM_COLUMNS = [
    "title", "genres", "production_companies", "release_date", "budget", "revenue",
    "rating", "title_clean", "year", "ratio",
]

# The rejection reasons, in the order the checks apply.
REJECT_REASONS = ["title", "genres", "production_companies", "revenue", "budget", "both_zero"]


def project_columns(df: DataFrame, columns: "list[str] | None" = None) -> DataFrame:
    """Keep ``columns`` (by default the seven the film jobs use), in that order."""
    return df.select(*(columns or FILM_SOURCE_COLUMNS))


def drop_columns(df: DataFrame, columns: "list[str]") -> DataFrame:
    """Drop ``columns``, such as the genre list before publishing linked films."""
    return df.drop(*columns)


def rename_column(df: DataFrame, old: str = "vote_average", new: str = "rating") -> DataFrame:
    """Rename ``old`` to ``new`` (by default vote_average to rating), values untouched."""
    return df.withColumnRenamed(old, new)


def cast_amounts(df: DataFrame, columns: "tuple[str, ...]" = ("budget", "revenue"), suffix: str = "_value") -> DataFrame:
    """Add ``<col><suffix>``: the number each amount text reads as, NaN and infinities included."""
    return df.withColumns({f"{c}{suffix}": read_number(c) for c in columns})


def _validation_rules(df_title: Column, genres: Column, companies: Column, budget: Column, revenue: Column) -> "list[tuple[str, Column]]":
    """(reason, passes) pairs; ``passes`` is never null."""
    b, r = finite_amount(budget), finite_amount(revenue)
    t = trim_spaces(df_title)
    return [
        ("title", df_title.isNotNull() & (t != "")),
        ("genres", genres.isNotNull()),
        ("production_companies", companies.isNotNull()),
        ("revenue", r.isNotNull()),
        ("budget", b.isNotNull()),
        ("both_zero", F.coalesce((b != 0) | (r != 0), F.lit(False))),
    ]


def _film_checks(df: DataFrame) -> "list[tuple[str, Column]]":
    return _validation_rules(F.col("title"), F.col("genres"), F.col("production_companies"), F.col("budget"), F.col("revenue"))


def valid_film(df: DataFrame) -> Column:
    """True when a raw row passes every check."""
    ok = F.lit(True)
    for _, passes in _film_checks(df):
        ok = ok & passes
    return ok


def reject_reason(df: DataFrame) -> Column:
    """The first failing check of a raw row, null when it passes them all."""
    expr = None
    for reason, passes in _film_checks(df):
        expr = F.when(~passes, F.lit(reason)) if expr is None else expr.when(~passes, F.lit(reason))
    return expr


def filter_nonblank(df: DataFrame, column: str = "title") -> DataFrame:
    """Rows whose ``column`` is non-null and non-empty after trimming spaces."""
    return df.where(F.col(column).isNotNull() & (trim_spaces(column) != ""))


def filter_not_null(df: DataFrame, columns: "tuple[str, ...]" = ("genres", "production_companies")) -> DataFrame:
    """Rows whose ``columns`` all carry a value; any text passes, parsing comes later."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_nonnegative(df: DataFrame, columns: "tuple[str, ...]" = ("budget", "revenue")) -> DataFrame:
    """Rows whose amounts all read as finite numbers >= 0."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & finite_amount(c).isNotNull()
    return df.where(cond)


def filter_any_nonzero(df: DataFrame, columns: "tuple[str, ...]" = ("budget", "revenue")) -> DataFrame:
    """Rows where at least one amount reads as a non-zero number (NaN and infinities count
    as non-zero); unreadable amounts count as not non-zero."""
    from cinelink.functions import read_number

    cond = F.lit(False)
    for c in columns:
        x = read_number(c)
        cond = cond | F.coalesce(x.isNaN() | (x != 0), F.lit(False))
    return df.where(cond)


def film_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that validation drops, unchanged, with the first check they fail as ``reason``."""
    return raw.withColumn("reason", reject_reason(raw)).where(F.col("reason").isNotNull())


def clean_films(raw: DataFrame, keep: "tuple[str, ...]" = ()) -> DataFrame:
    """Validated rows with the title trimmed, amounts as doubles, ``rating`` and the title key.

    Lists and the release date are still text. Repeats stay. Columns in ``keep`` pass through."""
    return raw.where(valid_film(raw)).select(
        trim_spaces("title").alias("title"),
        F.col("genres"),
        F.col("production_companies"),
        F.col("release_date"),
        finite_amount("budget").alias("budget"),
        finite_amount("revenue").alias("revenue"),
        F.col("vote_average").alias("rating"),
        title_key(trim_spaces("title")).alias("title_clean"),
        *keep,
    )


def json_names(df: DataFrame, column: str, target: "str | None" = None) -> DataFrame:
    """Replace (or add as ``target``) list text with the list of item names."""
    return df.withColumn(target or column, pluck_field(parse_json_list(column), "name"))


def prepare_films(raw: DataFrame, distinct: bool = False, keep: "tuple[str, ...]" = ()) -> DataFrame:
    """Typed films: name lists, clean title key, release year and budget-to-revenue ratio.

    ``distinct=True`` also removes exact repeated rows; the default keeps them, which is
    what the linkage rules count on. Columns in ``keep`` follow as they came."""
    cleaned = clean_films(project_columns(raw, [*FILM_SOURCE_COLUMNS, *keep]), keep)
    films = cleaned.select(
        "title",
        pluck_field(parse_json_list("genres"), "name").alias("genres"),
        pluck_field(parse_json_list("production_companies"), "name").alias("production_companies"),
        "release_date",
        "budget",
        "revenue",
        "rating",
        "title_clean",
        release_year("release_date").alias("year"),
        guarded_ratio("budget", "revenue").alias("ratio"),
        *keep,
    )
    return films.dropDuplicates() if distinct else films


def complete_rows(df: DataFrame, columns: "list[str] | None" = None) -> Column:
    """True when none of ``columns`` (default: all) is null. Null list elements don't count."""
    cond = F.lit(True)
    for c in columns or df.columns:
        cond = cond & F.col(c).isNotNull()
    return cond
