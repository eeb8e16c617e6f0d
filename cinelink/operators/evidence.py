"""Linking films by what their candidate articles say, where no URL qualifier tells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelink.operators import skew
from cinelink.operators.articles import prepare_articles
from cinelink.operators.insights import CAST_ANCHOR, FILM_KEYWORDS, keyword_matches, unlinked_films
from cinelink.operators.linkage import KEY


def article_evidence(docs: DataFrame) -> DataFrame:
    """Per title key, the article that most looks like a film's: ``title_clean``, ``url``,
    ``abstract`` and ``evidence``, the film words in its abstract plus one for a Cast section.

    Articles without a URL or without evidence don't count; ties go to the smallest URL, then
    the smallest abstract. Each partition keeps one article per key before the shuffle."""
    has_cast = F.coalesce(F.exists("links.sublink", lambda link: link.getField("anchor") == CAST_ANCHOR), F.lit(False))
    found = F.size(keyword_matches("abstract", FILM_KEYWORDS)) + has_cast.cast("int")
    weighed = prepare_articles(docs, found.alias("evidence"))
    best = weighed.where("url IS NOT NULL AND evidence > 0").groupBy(KEY).agg(
        F.min(F.struct((-F.col("evidence")).alias("less"), "url", "abstract")).alias("_best")
    )
    return best.select(KEY, "_best.url", "_best.abstract", (-F.col("_best.less")).alias("evidence"))


def link_by_evidence(films: DataFrame, docs: DataFrame) -> DataFrame:
    """Films with several candidates of which none is qualified as a film, each with the
    candidate that has the most evidence; films whose candidates have none are left out."""
    unqualified = unlinked_films(films, prepare_articles(docs)).where("reason = 'unqualified'").drop("candidates", "reason")
    buckets = skew.hot_key_buckets(films.select(KEY), KEY)
    linked = skew.salted_join(article_evidence(docs), unqualified, KEY, buckets)
    return linked.select("title", "release_date", "year", KEY, "url", "abstract", "evidence")
