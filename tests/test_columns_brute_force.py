"""Per-row catalogue and article columns against the plain-Python rules, on every row of
the small and odd tables."""

import math
import re
from collections import Counter

import pytest

from cinelink.plans import articles, films, reports
from cinelink.plans.inputs import abstracts, catalogue
from tests import brute_force as bf
from tests.helpers import close, rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture
def raw(spark, tables):
    return [r.asDict() for r in catalogue(spark, tables).collect()]


def same_number(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or close(a, b)


def test_release_year(spark, tables, raw):
    got = Counter((r.release_date, r.year) for r in films.release_years(spark, tables).collect())
    assert got == Counter((r["release_date"], bf.year_of(r["release_date"])) for r in raw)


def test_cast_amounts_and_guarded_ratio(spark, tables, raw):
    got = films.amount_values(spark, tables).collect()
    assert Counter((r.budget, r.revenue) for r in got) == Counter((r["budget"], r["revenue"]) for r in raw)
    for r in got:
        assert same_number(r.budget_value, bf.read_any(r.budget)), r.budget
        assert same_number(r.revenue_value, bf.read_any(r.revenue)), r.revenue
    ratios = films.amount_ratios(spark, tables).collect()
    for r in ratios:
        b, v = r.budget, r.revenue
        usable = b is not None and v is not None and math.isfinite(b) and math.isfinite(v) and b != 0 and v != 0
        assert same_number(r.ratio, b / v if usable else None)


def test_parsed_lists(spark, tables, raw):
    got = Counter((r.genres, None if r.genres_parsed is None else tuple((e.id, e.name) for e in r.genres_parsed)) for r in films.parsed_genres(spark, tables).collect())
    want = Counter((r["genres"], None if bf.parse_list(r["genres"]) is None else tuple(bf.parse_list(r["genres"]))) for r in raw)
    assert got == want
    got_ids = Counter((r.production_companies, None if r.company_ids is None else tuple(r.company_ids)) for r in films.company_ids(spark, tables).collect())
    want_ids = Counter(
        (r["production_companies"], None if bf.parse_list(r["production_companies"]) is None else tuple(i for i, _ in bf.parse_list(r["production_companies"])))
        for r in raw
    )
    assert got_ids == want_ids
    got_names = rows(films.genre_names(spark, tables))
    assert got_names == Counter((r["genres"], bf.names(r["genres"])) for r in raw)


def test_title_columns(spark, tables, raw):
    assert rows(films.title_keys(spark, tables)) == Counter((r["title"], bf.title_key(r["title"])) for r in raw)
    assert rows(films.lowercase_titles(spark, tables)) == Counter((r["title"], None if r["title"] is None else r["title"].lower()) for r in raw)


def first_failure(r):
    title = bf.trim(r["title"])
    if not title:
        return "title"
    if r["genres"] is None:
        return "genres"
    if r["production_companies"] is None:
        return "production_companies"
    rv, b = bf.read_finite(r["revenue"]), bf.read_finite(r["budget"])
    if rv is None or rv < 0:
        return "revenue"
    if b is None or b < 0:
        return "budget"
    if b == 0 and rv == 0:
        return "both_zero"
    return None


def test_rejects_and_filters(spark, tables, raw):
    got = Counter(r.reason for r in films.rejected_films(spark, tables).collect())
    want = Counter(first_failure(r) for r in raw if first_failure(r) is not None)
    assert got == want
    titled = sum(1 for r in raw if r["title"] is not None and bf.trim(r["title"]) != "")
    assert films.titled_rows(spark, tables).count() == titled
    nonneg = sum(1 for r in raw if all(bf.read_finite(r[c]) is not None and bf.read_finite(r[c]) >= 0 for c in ("budget", "revenue")))
    assert films.nonnegative_rows(spark, tables).count() == nonneg

    def nonzero(t):
        v = bf.read_any(t)
        return v is not None and (math.isnan(v) or v != 0)

    assert films.nonzero_rows(spark, tables).count() == sum(1 for r in raw if nonzero(r["budget"]) or nonzero(r["revenue"]))


def test_language_ratio_report(spark, tables, raw):
    kept = [r for r in raw if bf.prepare_film(r) is not None]
    sums = {}
    for r in kept:
        f = bf.prepare_film(r)
        s = sums.setdefault(r["original_language"], [0.0, 0.0])
        s[0] += f[4]
        s[1] += f[5]
    got = films.language_ratio_report(spark, tables).collect()
    assert len(got) == len(sums)
    for g in got:
        b, v = sums[g.original_language]
        assert close(g.sum_budget, b) and close(g.sum_revenue, v)
        assert same_number(g.ratio, None if v == 0 else b / v)


def test_list_sizes_expected_qualifiers_and_suspects(spark, tables, raw):
    prepared = [f for f in (bf.prepare_film(r) for r in raw) if f is not None]
    want_sizes = Counter((f[0], None if f[1] is None else len(f[1]), None if f[2] is None else len(f[2])) for f in prepared)
    assert rows(films.list_sizes(spark, tables)) == want_sizes
    want_q = Counter((f[0], f[8], None if f[8] is None else f"{f[8]}_film") for f in prepared)
    assert rows(films.expected_qualifiers(spark, tables)) == want_q
    want_s = Counter()
    for f in prepared:
        sb, sr = 0 < f[4] < 1000, 0 < f[5] < 1000
        if sb or sr:
            want_s[(f[0], f[8], f[4], f[5], "both" if sb and sr else "budget" if sb else "revenue")] += 1
    assert rows(films.suspect_amounts(spark, tables)) == want_s
    want_co = sum(1 for f in prepared if f[2])
    assert films.films_with_companies(spark, tables).count() == want_co


def test_catalogue_genre_report(spark, tables, raw):
    prepared = [f for f in (bf.prepare_film(r) for r in raw) if f is not None]
    expected = bf.list_report([(f[1], f[4], f[5]) for f in prepared])
    got = films.catalogue_genre_report(spark, tables).collect()
    assert {g.genre for g in got} == set(expected)
    for g in got:
        b, v, ratio = expected[g.genre]
        assert close(g.sum_budget, b) and close(g.sum_revenue, v) and same_number(g.ratio, ratio)


def test_keyword_articles(spark, tables):
    docs = abstracts(spark, tables).collect()
    want = Counter()
    for d in docs:
        low = (d.abstract or "").lower()
        found = tuple(k for k in ("screenplay", "runtime", "cast", "plot") if re.search(rf"(?<![^\W\d_]){k}(?![^\W\d_])", low))
        if found:
            want[(d.title, d.url, found)] += 1
    assert rows(articles.film_vocabulary_articles(spark, tables)) == want


def test_stage_counts(spark, tables, raw):
    got = {r.stage: r.n for r in reports.stage_row_counts(spark, tables).collect()}
    assert got["raw_films"] == len(raw)
    assert got["prepared_films"] == sum(1 for r in raw if bf.prepare_film(r) is not None)
    assert got["prepared_articles"] == abstracts(spark, tables).count()


def test_duplicate_ids(spark, tables, raw):
    from collections import defaultdict

    distinct = defaultdict(set)
    total = Counter()
    for r in raw:
        if r["id"] is not None:
            distinct[r["id"]].add(tuple(r.values()))
            total[r["id"]] += 1
    want = Counter((k, total[k], len(v)) for k, v in distinct.items() if len(v) > 1)
    assert rows(films.duplicate_ids(spark, tables)) == want
