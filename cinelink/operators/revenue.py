"""Estimating the revenue of films whose revenue is unknown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts that the films are dealt into by title key; each is estimated from the others.
PARTS = 5
# Budget bands per factor of ten.
BANDS = 2


def estimate_revenue(films: DataFrame) -> DataFrame:
    """Prepared films with a budget, each with ``estimated_revenue``: the median revenue of films
    in the same budget band whose revenue is known (above 0).

    A film's own part, which holds every film of its title key, is left out of what its estimate
    is learned from, so estimates of known films show how good the others are. A band without
    known films takes the median of all bands, and without any known film the budget stands in.
    The learned table has a row per part and band, so its size doesn't grow with the films."""
    part = F.pmod(F.xxhash64("title_clean"), F.lit(PARTS)).cast("int")
    band = F.floor(F.log10("budget") * BANDS)
    rows = films.where("budget > 0").withColumns({"part": part, "band": band})

    others = F.array(*[F.lit(p) for p in range(PARTS)])
    known = rows.where("revenue > 0").select("revenue", "band", F.explode(others).alias("learner"), "part").where("learner != part")
    median = F.percentile_approx("revenue", 0.5, 10000)
    by_band = known.groupBy(F.col("learner").alias("part"), "band").agg(median.alias("_in_band"))
    overall = known.groupBy(F.col("learner").alias("part")).agg(median.alias("_overall"))
    return rows.join(by_band, ["part", "band"], "left").join(overall, "part", "left").select(
        "title", "release_date", "year", "budget", "revenue",
        F.coalesce("_in_band", "_overall", "budget").alias("estimated_revenue"),
    )
