"""Search for unlinked films and learned near-miss links, against brute force."""

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import regex
from pyspark.sql import functions as F

from cinelink.operators import matching
from cinelink.plans import linkage
from cinelink.plans.inputs import prepared_articles
from tests.helpers import rows


def words(text):
    return regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower())


def ranked(queries, docs, k=10):
    """{(query, rank, url, abstract, score)} by scoring every document that holds a query word."""
    docs = [(u, a, Counter(words(a))) for u, a in docs if words(a)]
    sizes = [sum(c.values()) for *_, c in docs]
    places = defaultdict(list)
    for i, (*_, counts) in enumerate(docs):
        for word, f in counts.items():
            places[word].append((i, f))
    out = set()
    for query, asked in queries.items():
        scores = defaultdict(float)
        for word in set(asked):
            n = len(places[word])
            for i, f in places[word]:
                rarity = math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
                scores[i] += rarity * 2.2 * f / (f + 0.3 + 0.9 * sizes[i] * len(docs) / sum(sizes))
        best = sorted((-round(s, 6), docs[i][0], docs[i][1]) for i, s in scores.items())[:k]
        out |= {(query, rank, url, text, -s) for rank, (s, url, text) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_search_equals_scoring_every_abstract(spark, data_dir, tables):
    place = f"{data_dir}/{tables}"
    docs = prepared_articles(spark, place).where("url is not null").select("url", "abstract").distinct().collect()
    films = {(r.title_clean, r.year) for r in linkage.unlinked(spark, place).collect()}
    queries = {film: words(film[0]) + ([str(film[1])] if film[1] is not None else []) for film in films}
    got = linkage.article_search(spark, place).collect()
    assert {((r.title_clean, r.year), r["rank"], r.url, r.abstract, r.score) for r in got} == ranked(queries, docs)


def test_matches_are_learned_from_mixed_patterns():
    """Made up: three real matches in ten, which mostly give the year and speak of a film."""
    patterns = [(1, 1, 2, 4, 120), (1, 1, 1, 2, 100), (1, 0, 1, 3, 30), (0, 1, 2, 3, 50), (0, 0, 0, 1, 400), (0, 0, 0, 2, 250), (1, 0, 0, 1, 20), (0, 1, 0, 0, 30)]
    chance = matching.fit_matches(patterns)
    assert chance[1, 1, 2, 4] > 0.95 and chance[1, 1, 1, 2] > 0.9 and chance[0, 0, 0, 1] < 0.05 and chance[0, 0, 0, 2] < 0.1
    assert matching.fit_matches([]) == {}


def test_learned_links_beat_the_smallest_url(spark, data_dir):
    place = f"{data_dir}/sf0.1"
    got = linkage.learned_links(spark, place).collect()
    text = prepared_articles(spark, place).select(F.col("title_clean").alias("article_title_clean"), "url", "abstract").distinct()
    offered = defaultdict(set)
    for r in linkage.fuzzy_links(spark, place).where("url is not null").join(text, ["article_title_clean", "url"]).collect():
        offered[r.title, r.year, r.title_clean].add((r.url, r.abstract))
    film = lambda r: (r.title, r.year, r.title_clean)
    confirmed = lambda year, abstract: bool(re.search(rf"(?<!\w){year}(?!\w)", abstract or "") and re.search(r"(?i)\bfilm\b", abstract))
    accepted = [r for r in got if r.probability >= matching.ACCEPTED]
    right = {film(r) for r in accepted if confirmed(r.year, r.abstract)}
    smallest = [confirmed(f[1], min(pages, key=lambda p: (p[0], p[1] or ""))[1]) for f, pages in offered.items()]
    assert set(map(film, got)) == set(offered) and all((r.url, r.abstract) in offered[film(r)] for r in got)
    assert sum(confirmed(r.year, r.abstract) for r in accepted) / len(accepted) > sum(smallest) / len(smallest)
    possible = {f for f, pages in offered.items() if any(confirmed(f[1], text) for _, text in pages)}
    assert len(right) >= 0.8 * len(possible)


def test_article_traits_stand_for_every_pair(spark):
    """A hot key costs one row per combination of traits, and its counts add up to its articles."""
    arts = [("echoe", f"u{i}", f"A {1990 + i % 3} film with a plot. {1990 + i % 3}", "film" if i % 2 else "") for i in range(600)]
    arts += [("echoe", None, "1991", "film"), ("echoe", "v", None, None)]
    articles = spark.createDataFrame(arts, "article_title_clean string, url string, abstract string, url_type string")
    films = spark.createDataFrame([("echo", 1991, 2), ("echo", 2005, 1)], "title_clean string, year int, copies long")
    pairs = spark.createDataFrame([("echo", "echoe")], "title_clean string, article_title_clean string")
    found = matching.compared(films, pairs, matching.article_traits(articles, "article_title_clean"))
    assert rows(found.groupBy("year").agg(F.sum("n").alias("n")), ["year", "n"]) == Counter([(1991, 601), (2005, 601)])
    assert found.count() <= 10 and {r.year for r in found.where("gives_year = 1").collect()} == {1991}
    best = matching.likeliest_articles(found, ["title_clean", "year"]).collect()
    assert Counter(r.year for r in best) == {1991: 2, 2005: 1} and {r.url for r in best if r.year == 1991} <= {"u1", "u7"}
