"""The linkage step jobs against the plain-Python rules on the small and odd tables."""

from collections import Counter, defaultdict

import pytest

from cinelink.plans import articles, films, linkage, reports
from tests import brute_force as bf
from tests.helpers import close, freeze, rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture
def prepared(spark, tables):
    f = [tuple(freeze(v) for v in r) for r in films.films(spark, tables).collect()]
    a = [tuple(r) for r in articles.articles(spark, tables).collect()]
    return f, a


def pairs_of(film_rows, article_rows):
    by_key = defaultdict(list)
    for a in article_rows:
        if a[3] is not None:
            by_key[a[3]].append(a)
    out = []
    for f in film_rows:
        matches = by_key.get(f[7], []) if f[7] is not None else []
        if matches:
            out.extend(f + (a[1], a[2], a[4]) for a in matches)
        else:
            out.append(f + (None, None, None))
    return out


def complete(f):
    return all(v is not None for v in f)


def test_candidate_join_count_and_routes(spark, tables, prepared):
    f, a = prepared
    pairs = pairs_of(f, a)
    assert rows(linkage.candidate_pairs(spark, tables)) == Counter(pairs)
    counts = Counter()
    for p in pairs:
        counts[p[:10]] += p[10] is not None
    for p in pairs:
        counts.setdefault(p[:10], 0)
    assert rows(linkage.candidate_counts(spark, tables)) == Counter(k + (v,) for k, v in counts.items())
    routes = Counter(k + ("single" if v == 1 else "multiple",) for k, v in counts.items() if v >= 1)
    assert rows(linkage.candidate_routes(spark, tables)) == routes


def test_scores_best_and_qualified(spark, tables, prepared):
    f, a = prepared
    pairs = [p for p in pairs_of(f, a) if p[10] is not None]
    scored = Counter((p[0], p[8], p[10], p[12], bf.score(p[12], p[8])) for p in pairs)
    assert rows(linkage.scored_candidates(spark, tables)) == scored
    best = defaultdict(int)
    for s in scored:
        best[(s[0], s[1])] = max(best[(s[0], s[1])], s[4])
    assert rows(linkage.best_scored_candidates(spark, tables)) == Counter({s: n for s, n in scored.items() if s[4] == best[(s[0], s[1])]})
    qualified = Counter(p for p in pairs if p[12] == "film" or (p[8] is not None and p[12] == f"{p[8]}_film"))
    assert rows(linkage.qualified_candidates(spark, tables)) == qualified


def test_whole_row_resolve_union_and_dedup(spark, tables, prepared):
    f, a = prepared
    pairs = [p for p in pairs_of(f, a) if p[10] is not None]
    counts = Counter(p[:10] for p in pairs)
    single = Counter(p for p in pairs if complete(p[:10]) and counts[p[:10]] == 1)
    assert rows(linkage.single_candidate_pairs(spark, tables)) == single
    multi = [p for p in pairs if complete(p[:10]) and counts[p[:10]] > 1]
    scored = [(p, bf.score(p[12], p[8])) for p in multi]
    best = defaultdict(int)
    for p, s in scored:
        best[(p[0], p[8])] = max(best[(p[0], p[8])], s)
    resolved = Counter(p for p, s in scored if s > 0 and s == best[(p[0], p[8])])
    assert rows(linkage.resolved_candidates(spark, tables)) == resolved

    def linked_cols(p):
        return (p[0], p[4], p[8], p[5], p[6], p[9], p[1], p[2], p[10], p[11])

    union = Counter(linked_cols(p) for p in (single + resolved).elements())
    assert rows(linkage.combined_candidates(spark, tables)) == union
    dedup = {}
    for p in pairs:
        ident = linked_cols(p)[:8]
        cand = (p[10], p[11])
        cur = dedup.get(ident)
        order = (cand[0], (cand[1] is not None, cand[1]))
        if cur is None or order < (cur[0], (cur[1] is not None, cur[1])):
            dedup[ident] = cand
    assert rows(linkage.deduplicated_candidates(spark, tables)) == Counter(k + v for k, v in dedup.items())


def test_exploded_genres_and_yearly_totals(spark, tables, prepared):
    f, a = prepared
    linked = bf.link(f, a)
    exploded = Counter()
    totals = defaultdict(lambda: [0.0, 0.0])
    for ident in linked:
        title, budget, year, revenue, _, _, genres, _ = ident
        for g in genres or ():
            exploded[(title, year, g, budget, revenue)] += 1
        totals[year][0] += budget
        totals[year][1] += revenue
    assert rows(reports.linked_genre_rows(spark, tables)) == exploded
    got = reports.yearly_totals(spark, tables).collect()
    assert {r.year for r in got} == set(totals)
    for r in got:
        assert close(r.sum_budget, totals[r.year][0]) and close(r.sum_revenue, totals[r.year][1])


def test_quantiles_and_top_movie_reports(spark, tables, prepared):
    f, a = prepared
    linked = bf.link(f, a)
    per_genre = defaultdict(list)
    for ident in linked:
        for g in ident[6] or ():
            per_genre[g].append(ident[5])
    got = reports.genre_ratio_quantiles(spark, tables).collect()
    assert {r.genre for r in got} == set(per_genre)
    for r in got:
        values = sorted(per_genre[r.genre])
        n = len(values)
        assert r.films == n
        for q, v in ((0.5, r.median_ratio), (0.9, r.p90_ratio)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1
    highest = sorted(linked, key=lambda ident: (ident[5] is None, -(ident[5] or 0)))[:1000]
    for report, name, at in ((reports.top_films_genre_report, "genre", 6), (reports.top_films_company_report, "production_company", 7)):
        sums = defaultdict(lambda: [0.0, 0.0])
        for ident in highest:
            for value in ident[at] or ():
                sums[value][0] += ident[1]
                sums[value][1] += ident[3]
        top = {r[name]: r for r in report(spark, tables).collect()}
        assert top.keys() == sums.keys()
        assert all(close(top[v].sum_budget, budget) and close(top[v].sum_revenue, revenue) for v, (budget, revenue) in sums.items())


def test_company_report_by_year(spark, tables, prepared):
    f, a = prepared
    sums = defaultdict(lambda: [0.0, 0.0])
    for ident in bf.link(f, a):
        for c in ident[7] or ():
            sums[(c, ident[2])][0] += ident[1]
            sums[(c, ident[2])][1] += ident[3]
    got = reports.company_report_by_year(spark, tables).collect()
    assert {(r.production_company, r.year) for r in got} == set(sums)
    for r in got:
        b, v = sums[(r.production_company, r.year)]
        assert close(r.sum_budget, b) and close(r.sum_revenue, v)
