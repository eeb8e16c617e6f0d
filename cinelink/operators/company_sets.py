"""Groups of production companies that make films together again and again.

Of all sets that the same films list, only the largest is of interest. Such closed sets are found
by growing them one company at a time: a round adds each possible company to each set of the round
before and completes the result with the companies that all its films share. A set may only be
grown by companies that come after the one that made it, and is dropped where completing it adds
an earlier one, so each set comes up exactly once. Films with equal company lists travel as one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.operators.reports import with_ratio_of_sums
from cinelink.sources.workspace import work_dir

# The fewest joint films of a group.
MIN_FILMS = 2


def _company_lists(films: DataFrame, column: str, min_films: int) -> DataFrame:
    """Each distinct list of two or more companies that are in ``min_films`` films at least, in
    order, with the number of films that have it and their totals."""
    names = F.array_sort(F.array_distinct(F.filter(column, lambda c: c.isNotNull())))
    lists = films.select(names.alias("listed"), "budget", "revenue").where(F.size("listed") > 1).groupBy("listed")
    lists = lists.agg(F.count(F.lit(1)).alias("films"), F.sum("budget").alias("budget"), F.sum("revenue").alias("revenue"))
    rows = lists.select(F.xxhash64("listed").alias("list_id"), "*")
    often = rows.select(F.explode("listed").alias("company"), "films").groupBy("company").agg(F.sum("films").alias("n")).where(F.col("n") >= min_films)
    kept = rows.select("list_id", F.explode("listed").alias("company"), "films", "budget", "revenue").join(often, "company", "left_semi")
    totals = [F.any_value(c).alias(c) for c in ("films", "budget", "revenue")]
    return kept.groupBy("list_id").agg(F.array_sort(F.collect_list("company")).alias("listed"), *totals).where(F.size("listed") > 1).drop("list_id")


def frequent_company_sets(films: DataFrame, min_films: int = MIN_FILMS, column: str = "production_companies") -> DataFrame:
    """One row per group of two or more companies with at least ``min_films`` joint films:
    companies (in code-point order), films, sum_budget, sum_revenue and ratio.

    Joint films list all of the group and may list others; a set whose joint films all list a
    further company is left out. Null names and repeats in a list don't count."""
    spark = films.sparkSession
    place = work_dir(spark, "company_sets")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{place}/{name}")
        return spark.read.parquet(f"{place}/{name}")

    lists = stored("lists", _company_lists(films, column, min_films))
    rows = lists.select(F.array().cast("array<string>").alias("base"), F.lit("").alias("latest"), "*")
    turn, found = 0, []
    while True:
        later = F.filter("listed", lambda c: ((F.col("latest") < c) | (F.size("base") == 0)) & ~F.array_contains("base", c))
        grown = rows.select("base", F.explode(later).alias("added"), "listed", "films", "budget", "revenue")
        shares = grown.select("base", "added", F.explode("listed").alias("company"), "films", "budget", "revenue")
        shares = shares.groupBy("base", "added", "company").agg(*[F.sum(c).alias(c) for c in ("films", "budget", "revenue")])
        shares = stored(f"shares{turn}", shares.where(F.col("films") >= min_films))
        # The added company is in all films of its set; others are if they are in as many.
        whole = shares.where("company = added").drop("company")
        common = shares.select("base", "added", "company", "films").join(whole, ["base", "added", "films"])
        sets = common.groupBy("base", "added").agg(
            F.array_sort(F.collect_list("company")).alias("companies"), *[F.any_value(c).alias(c) for c in ("films", "budget", "revenue")]
        )
        before = [F.filter(c, lambda name: name < F.col("added")) for c in ("companies", "base")]
        sets = stored(f"sets{turn}", sets.where(before[0] == before[1]))
        found.append(f"{place}/sets{turn}")
        if sets.isEmpty():
            break
        next_rows = grown.join(sets.select("base", "added", "companies"), ["base", "added"])
        next_rows = next_rows.select(F.col("companies").alias("base"), F.col("added").alias("latest"), "listed", "films", "budget", "revenue")
        rows, turn = stored(f"rows{turn}", next_rows.where(F.size("listed") > F.size("base"))), turn + 1
    groups = spark.read.parquet(*found).where(F.size("companies") > 1)
    return with_ratio_of_sums(groups.select("companies", "films", F.col("budget").alias("sum_budget"), F.col("revenue").alias("sum_revenue")))
