"""Companies ranked by the partners they make films with.

A company passes its score on to its partners in proportion to their joint films, and gets a
small share of its own besides. Scores are the solution of that system of equations. Per unit
of joint films the system is symmetric, so Chebyshev iteration solves it in about a third of
the rounds that plain repetition takes, and the gap left in a round bounds the error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.sources.workspace import work_dir

# The part of a score that is passed on to partners.
PASSED_ON = 0.85
# The largest relative error of any score.
PRECISION = 1e-8
# Rounds planned as one job.
ROUNDS = 4


def joint_films(films: DataFrame, column: str = "production_companies") -> DataFrame:
    """(a, b, films) for every two different companies that some row of ``films`` lists both."""
    names = films.select(F.array_distinct(F.filter(column, lambda c: c.isNotNull())).alias("names")).where(F.size("names") > 1)
    pairs = names.select(F.explode("names").alias("a"), "names").select("a", F.explode("names").alias("b")).where("a != b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("films"))


def company_rank(films: DataFrame, column: str = "production_companies") -> DataFrame:
    """One row per company listed in ``films``: production_company, partners and score.

    Scores add up to 1. A company without partners shares its score among all companies."""
    spark = films.sparkSession
    place = work_dir(spark, "company_rank")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{place}/{name}")
        return spark.read.parquet(f"{place}/{name}")

    pairs = stored("pairs", joint_films(films, column))
    ties = pairs.groupBy(F.col("a").alias("company")).agg(F.count(F.lit(1)).alias("partners"), F.sum("films").alias("total"))
    listed = films.select(F.explode(column).alias("company")).where("company is not null").distinct()
    companies = stored("companies", listed.join(ties, "company", "left").fillna(0, ["partners", "total"]))
    all_, alone = companies.agg(F.count(F.lit(1)), F.count(F.when(F.col("partners") == 0, 1))).first()
    # What every company gets without partners: its own share and that of companies without any.
    base = (1 - PASSED_ON) / (all_ - PASSED_ON * alone) if all_ else 0.0

    # Scores are kept per joint film, as ``now`` and ``past``, those of the last two rounds.
    state = companies.where("partners > 0").select("company", "total", F.lit(1 / max(all_, 1)).alias("now"), F.lit(0.0).alias("past"), F.lit(0.0).alias("next"))
    weight, turn = 1.0, 0
    while alone < all_:
        for _ in range(ROUNDS):
            given = pairs.join(state.select(F.col("company").alias("b"), "now"), "b").groupBy(F.col("a").alias("company"))
            met = state.drop("next").join(given.agg(F.sum(F.col("films") * F.col("now")).alias("got")), "company")
            better = met.withColumn("next", (F.lit(base) + PASSED_ON * F.col("got")) / F.col("total"))
            state = better.select(
                "company", "total", (weight * (F.col("next") - F.col("past")) + F.col("past")).alias("now"), F.col("now").alias("past"), "next"
            )
            weight = 1 / (1 - PASSED_ON**2 / 2) if weight == 1 else 1 / (1 - PASSED_ON**2 * weight / 4)
        state, turn = stored(f"round{turn}", state), turn + 1
        gap, least = state.agg(F.max(F.abs(F.col("next") - F.col("past"))), F.min("next")).first()
        if gap * PASSED_ON / (1 - PASSED_ON) <= PRECISION * least:
            break
    scores = state.select("company", (F.col("next") * F.col("total")).alias("score"))
    return companies.join(scores, "company", "left").select(
        F.col("company").alias("production_company"), "partners", F.coalesce("score", F.lit(base)).alias("score")
    )
