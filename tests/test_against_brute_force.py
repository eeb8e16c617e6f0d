"""Spark jobs against the plain-Python rules on the small and the odd tables."""

from collections import Counter

import pytest

from cinelink.operators import reports
from cinelink.operators.linkage import link_records
from cinelink.plans import articles, films, linkage
from cinelink.plans.inputs import abstracts, catalogue
from tests import brute_force as bf
from tests.helpers import close, rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture
def expected_films(spark, tables):
    raw = [r.asDict() for r in catalogue(spark, tables).collect()]
    return [f for f in (bf.prepare_film(r) for r in raw) if f is not None]


@pytest.fixture
def expected_articles(spark, tables):
    return [bf.prepare_article(r.asDict()) for r in abstracts(spark, tables).collect()]


def test_prepare_films(spark, tables, expected_films):
    got = rows(films.films(spark, tables))
    assert sum(got.values()) == len(expected_films)
    assert got == rows_of(expected_films)


def rows_of(items):
    return Counter(items)


def test_prepare_articles(spark, tables, expected_articles):
    assert rows(articles.articles(spark, tables)) == rows_of(expected_articles)


@pytest.mark.parametrize("drop_incomplete,dedup_input", [(True, False), (False, False), (True, True)])
def test_link_records(spark, tables, expected_films, expected_articles, drop_incomplete, dedup_input):
    expected = bf.link(expected_films, expected_articles, drop_incomplete, dedup_input)
    got_df = link_records(films.films(spark, tables), articles.articles(spark, tables), drop_incomplete, dedup_input)
    got = rows(got_df)
    assert sum(got.values()) == len(got), "one row per film identity"
    got_map = {k[:8]: k[8:] for k in got}
    assert got_map == expected


def test_stepwise_linkage_agrees(spark, tables):
    from cinelink.operators.linkage import link_records_stepwise

    f, a = films.films(spark, tables), articles.articles(spark, tables)
    assert rows(link_records(f, a)) == rows(link_records_stepwise(f, a))


def test_genre_and_company_reports(spark, tables, expected_films, expected_articles):
    linked = bf.link(expected_films, expected_articles)
    for column, name, index in (("genres", "genre", 6), ("production_companies", "production_company", 7)):
        expected = bf.list_report([(k[index], k[1], k[3]) for k in linked])
        got = reports.list_dimension_report(linkage.linked_films(spark, tables), column, name).collect()
        assert len(got) == len(expected)
        for r in got:
            b, rv, ratio = expected[r[name]]
            assert close(r.sum_budget, b) and close(r.sum_revenue, rv) and close(r.ratio, ratio)
        ratios = [r.ratio for r in got]
        nulls = [x for x in ratios if x is None]
        assert ratios[: len(nulls)] == nulls
        assert ratios[len(nulls):] == sorted(ratios[len(nulls):])


def test_top_k_is_a_prefix_of_the_full_order(spark, tables):
    linked = linkage.linked_films(spark, tables)
    top = [r.ratio for r in reports.top_k_by_ratio(linked, k=50).collect()]
    everything = sorted((r.ratio for r in linked.collect()), reverse=True)
    assert top == everything[:50]


def test_unlinked_and_link_rates(spark, tables, expected_films, expected_articles):
    linked_identities = bf.link(expected_films, expected_articles)
    got = linkage.unlinked(spark, tables).collect()
    listed = sum(1 for _ in got)
    linked_rows = sum(
        1
        for f in expected_films
        if all(v is not None for v in f) and (f[0], f[4], f[8], f[5], f[6], f[9], f[1], f[2]) in linked_identities
    )
    # Every prepared row is either listed or belongs to a linked identity.
    assert listed + linked_rows >= len(expected_films)
    assert {r.reason for r in got} <= {"incomplete", "no_candidate", "unqualified"}
    for r in got:
        if r.reason == "no_candidate":
            assert r.candidates == 0
        if r.reason == "unqualified":
            assert r.candidates > 1
    rates = linkage.link_rates(spark, tables).collect()
    assert sum(r.films for r in rates) == len(expected_films)
    assert sum(r.films - r.linked for r in rates) == listed


def one_edit(a, b):
    """True when a and b are exactly one insertion, deletion or substitution apart."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    i = 0
    while i < len(short) and short[i] == long_[i]:
        i += 1
    return short[i:] == long_[i + 1 :]


def test_fuzzy_title_link(spark, tables):
    lonely = [r for r in linkage.unlinked(spark, tables).collect() if r.reason == "no_candidate"]
    arts = [(r.title_clean, r.url) for r in articles.articles(spark, tables).collect()]
    keys = {k for k, _ in arts if k is not None and len(k) >= 5}
    by_key = Counter(arts)
    expected = Counter()
    for f in lonely:
        if len(f.title_clean) < 5:
            continue
        for k in keys:
            if one_edit(f.title_clean, k):
                for (ak, url), c in by_key.items():
                    if ak == k:
                        expected[(f.title, f.year, f.title_clean, k, url)] += c
    assert rows(linkage.fuzzy_links(spark, tables)) == expected


def test_link_methods_add_up(spark, tables, expected_films):
    got = {r.method: r.films for r in linkage.link_method_counts(spark, tables).collect()}
    assert sum(got.values()) == len(expected_films)
    assert set(got) <= {"sole_candidate", "year_film", "film", "unlinked"}


def test_relinked_after_merging_deliveries(spark, tables, expected_articles):
    from cinelink.plans import updates

    merged = [r.asDict() for r in updates.merged_catalogue_frame(spark, tables).collect()]
    merged_films = [f for f in (bf.prepare_film(r) for r in merged) if f is not None]
    expected = bf.link(merged_films, expected_articles)
    got = {k[:8]: k[8:] for k in rows(updates.relinked_films(spark, tables))}
    assert got == expected


def test_distinct_title_key_estimate(spark, tables, expected_articles):
    exact = len({a[3] for a in expected_articles if a[3] is not None})
    (estimate,) = articles.distinct_title_keys(spark, tables).first()
    assert abs(estimate - exact) <= 0.05 * exact
