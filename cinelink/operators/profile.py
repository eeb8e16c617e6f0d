"""Data-quality profiles, stage counts and skew diagnostics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Blank: empty or only spaces, tabs and line breaks.
_BLANK = r"^[ \t\r\n]*$"


def column_profile(df: DataFrame, columns: "list[str] | None" = None) -> DataFrame:
    """Per column: rows, nulls, blanks (non-null and empty or white space only) and distinct
    non-null values.

    The table is unpivoted to (column_name, value) so one aggregation covers every column;
    the distinct count is planned as a partial aggregation on (column_name, value)."""
    columns = columns or df.columns
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").rlike(_BLANK)).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
    )


def stage_counts(stages: "list[tuple[str, DataFrame]]") -> DataFrame:
    """One (stage, n) row per named DataFrame. Each count is a global aggregate of
    per-partition counts."""
    rows = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n") for name, df in stages]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def heavy_hitters(df: DataFrame, key: str, k: int = 20, count_name: str = "docs") -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their counts and rank (1 = most),
    ties to the smaller value. Counting is a partial aggregation; the top k is a
    per-partition top-k merged on one task, which holds k rows per partition."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(k)
    # The window runs over the k rows the limit left.
    rank = F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(key))).cast(T.IntegerType())
    return top.select(key, count_name, rank.alias("rank"))


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01, name: str = "approx_keys") -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def value_counts(df: DataFrame, column: str, name: str = "docs") -> DataFrame:
    """Rows per distinct value, null and '' included as groups."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys carried by more than one distinct row: (key, rows, distinct_rows). Exact copies
    count in ``rows`` only. Both counts come from partial aggregations."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("distinct_rows") > 1)
