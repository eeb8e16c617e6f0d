"""Deciding which near-miss title matches are real, learned from the tables themselves.

A film and an article whose titles differ by one letter are compared on a few traits: does
the abstract give the film's year, does it speak of a film, does it use film vocabulary, and
what does the URL qualifier say. The traits of real matches and of chance ones mix in unknown
proportion; expectation maximisation finds the proportion and how often each kind shows each
trait, as in classical record linkage without labels.

Pairs are never built one by one. An article key keeps one row per combination of traits and
year, so a title with a large share of all articles is a small table, and a film meets that.
The model is fitted on the counts of the few possible patterns.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.operators.insights import FILM_KEYWORDS, keyword_matches
from cinelink.operators.reconcile import repeat_rows

# What a pair is compared on. Every trait is a small number; 0 speaks least for a match.
TRAITS = ["gives_year", "says_film", "vocabulary", "qualifier"]
LEVELS = {"gives_year": 2, "says_film": 2, "vocabulary": 3, "qualifier": 5}
# A link is accepted from this probability on.
ACCEPTED = 0.5

_NUMBER = r"(?<![\p{L}\p{N}])([0-9]{1,4})(?![\p{L}\p{N}])"
_FILM_WORD = r"(?i)(?<![\p{L}\p{N}])film(?![\p{L}\p{N}])"
_TRAITS_OF_ARTICLE = ["says_film", "vocabulary", "kind", "qualifier_year"]


def article_traits(articles: DataFrame, key: str = "title_clean") -> DataFrame:
    """Articles with a URL, reduced to one row per title key, traits and year given in the abstract.

    ``given`` is null in the row that covers all articles of these traits. ``n`` counts
    articles and ``pick`` is the one with the smallest url, then abstract."""
    text = F.coalesce("abstract", F.lit(""))
    year = F.regexp_extract(F.coalesce("url_type", F.lit("")), r"^([0-9]{1,4})_(?:.*_)?film$", 1)
    kind = F.when(year != "", "year film").when(F.col("url_type").rlike("(^|_)film$"), "film").when(F.col("url_type") == "", "none").otherwise("other")
    given = F.array_distinct(F.regexp_extract_all(text, F.lit(_NUMBER), F.lit(1)))
    rows = articles.where("url is not null").select(
        key, text.rlike(_FILM_WORD).cast("int").alias("says_film"), F.least(F.size(keyword_matches("abstract", FILM_KEYWORDS)), F.lit(2)).alias("vocabulary"),
        kind.alias("kind"), year.alias("qualifier_year"), F.explode(F.concat(F.array(F.lit(None).cast("string")), given)).alias("given"), "url", "abstract",
    ).fillna(0, ["vocabulary"])
    return rows.groupBy(key, *_TRAITS_OF_ARTICLE, "given").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("url", "abstract")).alias("pick"))


def compared(films: DataFrame, pairs: DataFrame, traits: DataFrame) -> DataFrame:
    """One row per film, article key and pattern: the traits, how many articles show them (``n``)
    and the one to take (``pick``).

    ``films`` need title_clean and year, ``pairs`` (title_clean, article_title_clean) say which
    keys to compare, and ``traits`` are those of ``article_traits`` by article_title_clean.
    Articles that give the film's year also stand in the row that covers all; that row's count
    is corrected, and its pick only matters where no article gives the year."""
    year = F.col("year").cast("string")
    met = films.join(pairs, "title_clean").join(traits, "article_title_clean").where(F.col("given").isNull() | (F.col("given") == year))
    qualifier = (
        F.when(F.col("qualifier_year") == year, 4).when(F.col("kind") == "film", 3).when(F.col("kind") == "none", 2)
        .when(F.col("kind") == "other", 1).otherwise(0)
    )
    grouped = met.groupBy(*films.columns, "article_title_clean", *_TRAITS_OF_ARTICLE).agg(
        F.max(F.when(F.col("given").isNull(), F.col("n"))).alias("all"), F.min(F.when(F.col("given").isNull(), F.col("pick"))).alias("any"),
        F.coalesce(F.max(F.when(F.col("given").isNotNull(), F.col("n"))), F.lit(0)).alias("dated"), F.min(F.when(F.col("given").isNotNull(), F.col("pick"))).alias("best"),
    )
    both = F.explode(F.array(
        F.struct(F.lit(1).alias("gives_year"), F.col("dated").alias("n"), F.col("best").alias("pick")),
        F.struct(F.lit(0).alias("gives_year"), (F.col("all") - F.col("dated")).alias("n"), F.col("any").alias("pick")),
    )).alias("of")
    rows = grouped.select(*films.columns, "says_film", "vocabulary", qualifier.alias("qualifier"), both)
    return rows.where("of.n > 0").select(*films.columns, "of.gives_year", "says_film", "vocabulary", "qualifier", "of.n", "of.pick")


def fit_matches(patterns: "list[tuple]", rounds: int = 500) -> "dict[tuple, float]":
    """The probability of a match for each pattern of traits, from (traits..., count) rows.

    Real matches are taken to be the kind that gives the film's year more often."""
    if not patterns:
        return {}
    table = np.array(patterns, float)
    traits, count = table[:, :-1].astype(int), table[:, -1]
    sizes = [LEVELS[t] for t in TRAITS]
    # Start from traits that speak for a match among matches, and the other way round among others.
    kinds = [[np.arange(1, n + 1) / (n * (n + 1) / 2) for n in sizes], [np.arange(n, 0, -1) / (n * (n + 1) / 2) for n in sizes]]
    share = 0.5
    for _ in range(rounds):
        like = [np.prod([levels[traits[:, i]] for i, levels in enumerate(kind)], axis=0) for kind in kinds]
        match = share * like[0] / (share * like[0] + (1 - share) * like[1])
        before, share = share, float((match * count).sum() / count.sum())
        # One made-up pair per level keeps every probability above zero.
        weights = [match * count, (1 - match) * count]
        kinds = [[(np.bincount(traits[:, i], w, n) + 1) / (w.sum() + n) for i, n in enumerate(sizes)] for w in weights]
        if abs(share - before) < 1e-10:
            break
    if kinds[0][0][1] < kinds[1][0][1]:
        match = 1 - match
    return {tuple(map(int, row)): float(p) for row, p in zip(traits, match)}


def likeliest_articles(rows: DataFrame, carry: "list[str]") -> DataFrame:
    """Per film of ``rows`` (from ``compared``) the likeliest article: ``carry``, url, abstract and
    probability. Of equally likely ones the smallest url, then abstract, wins."""
    counts = rows.groupBy(*TRAITS).agg(F.sum(F.col("n") * F.col("copies")).alias("n"))
    # At most one row per pattern of traits, however many pairs there are.
    chances = fit_matches([tuple(r) for r in counts.orderBy(*TRAITS).collect()])
    if not chances:
        return repeat_rows(rows.select(*carry, "pick.*", F.lit(0.0).alias("probability"), "copies"), "copies")
    table = F.create_map(*[F.lit(x) for pattern, p in chances.items() for x in (" ".join(map(str, pattern)), p)])
    rated = rows.withColumn("chance", table[F.concat_ws(" ", *TRAITS)])
    best = rated.groupBy(*carry, "copies").agg(F.min(F.struct((-F.col("chance")).alias("less"), "pick.url", "pick.abstract")).alias("best"))
    return repeat_rows(best.select(*carry, "best.url", "best.abstract", (-F.col("best.less")).alias("probability"), "copies"), "copies")
