"""Results do not depend on ANSI mode, and linkage agrees with the plain-Python rules on
random small inputs."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelink.operators.linkage import link_records
from cinelink.plans import articles, films, linkage, reports
from tests import brute_force as bf
from tests.helpers import rows

JOBS = [films.films, articles.articles, linkage.linked_films, reports.genres_report, linkage.unlinked, films.amount_ratios]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_with_ansi_on_and_off(spark, data_dir, job):
    tables = f"{data_dir}/odd"
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = rows(job(spark, tables))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        legacy = rows(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    nan = Counter({k: v for k, v in strict.items() if any(isinstance(x, float) and x != x for x in k)})
    assert strict - nan == legacy - Counter({k: v for k, v in legacy.items() if any(isinstance(x, float) and x != x for x in k)})


FILM_SCHEMA = (
    "title string, genres array<string>, production_companies array<string>, release_date string, "
    "budget double, revenue double, rating string, title_clean string, year int, ratio double"
)
ARTICLE_SCHEMA = "title string, url string, abstract string, title_clean string, url_type string"

keys = st.sampled_from(["alpha", "beta", "", "gamma"])
films_st = st.lists(
    st.tuples(
        keys,
        st.sampled_from([("G",), ("G", "H"), (), None]),
        st.sampled_from([1995, 1996, None]),
        st.sampled_from([1.0, 2.0]),
        st.sampled_from(["5.0", None]),
        st.sampled_from(["1995-01-01", "1995-06-01"]),
    ),
    min_size=1,
    max_size=12,
)
articles_st = st.lists(
    st.tuples(
        keys,
        st.sampled_from(["", "film", "1995_film", "1996_film", "novel", "Film"]),
        st.sampled_from(["u1", "u2", "u3", None]),
        st.sampled_from(["a", "b", None]),
    ),
    max_size=14,
)


def film_row(t):
    key, genres, year, budget, rating, date = t
    g = None if genres is None else tuple(genres)
    return (key.title() or "(x)", g, ("P",), date, budget, 4.0, rating, key, year, budget / 4.0)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(films_st, articles_st)
def test_linkage_matches_rules_on_random_inputs(spark, film_items, article_items):
    film_rows = [film_row(t) for t in film_items]
    article_rows = [("T", f"{u}({q})" if u else None, a, k, q if u else None) for k, q, u, a in article_items]
    f = spark.createDataFrame([tuple(list(x) if isinstance(x, tuple) else x for x in r) for r in film_rows], FILM_SCHEMA)
    a = spark.createDataFrame(article_rows, ARTICLE_SCHEMA)
    for drop, dedup in ((True, False), (False, False), (True, True)):
        expected = bf.link(film_rows, article_rows, drop, dedup)
        for partitions in (1, 5):
            got = {k[:8]: k[8:] for k in rows(link_records(f, a, drop, dedup, partitions=partitions))}
            assert got == expected, (drop, dedup, partitions)
