"""Linkage on hand-written films and articles."""

from pyspark.sql import functions as F

from cinelink.operators import linkage as ops
from cinelink.operators import skew
from cinelink.operators.linkage import link_records, link_records_stepwise
from tests.helpers import rows

FILM_SCHEMA = (
    "title string, budget double, year long, revenue double, rating double, ratio double, "
    "genres array<string>, production_companies array<string>, title_clean string"
)
ARTICLE_SCHEMA = "title string, url string, abstract string, title_clean string, url_type string"
A_FILM = ("Kelp (Restored)", 90.0, 2008, 360.0, 7.0, 0.25, ["Nature", "Short"], ["Tidal"], "kelp")


def films(spark, *extra):
    return spark.createDataFrame([A_FILM, *extra], FILM_SCHEMA)


def articles(spark, rows_):
    return spark.createDataFrame(rows_, ARTICLE_SCHEMA)


def link(spark, arts, film_rows=None, **kw):
    f = spark.createDataFrame(film_rows, FILM_SCHEMA) if film_rows is not None else films(spark)
    return link_records(f, articles(spark, arts), **kw).collect()


def article(qualifier="", url=None, key="kelp", abstract="About kelp."):
    """An article whose address carries its qualifier."""
    return (key.title(), url or f"https://en.example.org/wiki/Kelp_({qualifier})", abstract, key, qualifier)


def chosen(spark, *qualifiers):
    return [r.url.rpartition("(")[2].rstrip(")") for r in link(spark, [article(q) for q in qualifiers])]


def test_among_several_candidates_only_film_qualifiers_count(spark):
    assert chosen(spark, "plant", "album") == []
    assert chosen(spark, "plant", "film", "2009_film") == ["film"]
    assert chosen(spark, "film", "plant", "2008_film", "2008_film") == ["2008_film"]


def test_a_lone_candidate_needs_no_qualifier(spark):
    assert chosen(spark, "plant") == ["plant"]
    assert chosen(spark, "") == [""]


def test_duplicated_film_counts_as_ambiguous(spark):
    arts = [("A", "http://a", "X", "kelp", "")]
    assert link(spark, arts, [A_FILM, A_FILM]) == []
    assert len(link(spark, arts, [A_FILM, A_FILM], dedup_input=True)) == 1


def test_null_url_candidates_are_ignored(spark):
    arts = [("A", None, "X", "kelp", None), ("A", "http://a", "Y", "kelp", "")]
    assert [r.url for r in link(spark, arts)] == ["http://a"]


def made_film(key, spent, earned, year=1987, rating=6.4):
    """A film whose ratio follows from its amounts."""
    return (key.upper(), spent, year, earned, rating, spent / earned, ["Mystery"], ["Lantern Works", "Oru"], key)


def test_incomplete_film_links_only_when_asked(spark):
    unrated = made_film("marsh lights", 12.0, 48.0, rating=None)
    about = [article("novel", key="marsh lights")]
    assert link(spark, about, [unrated]) == []
    assert [(r.title, r.rating) for r in link(spark, about, [unrated], drop_incomplete=False)] == [("MARSH LIGHTS", None)]


def test_film_without_a_year_takes_no_year_qualifier(spark):
    undated = made_film("ferry", 5.0, 4.0, year=None)
    about = [article(q, key="ferry") for q in ("1987_film", "None_film", "film", "ship")]
    assert [r.url[-6:] for r in link(spark, about, [undated], drop_incomplete=False)] == ["(film)"]
    assert link(spark, about[:2], [undated], drop_incomplete=False) == []


def test_equal_scores_fall_to_the_smallest_url_then_abstract(spark):
    film = made_film("glass harbour", 70.0, 35.0)
    about = [
        article("1987_film", url=f"https://en.example.org/{place}", key="glass harbour", abstract=text)
        for place, text in (("c", "Early."), ("b", "Later."), ("b", "Again."), ("b", None))
    ]
    assert [(r.url[-1], r.abstract) for r in link(spark, about[:3], [film])] == [("b", "Again.")]
    assert [(r.url[-1], r.abstract) for r in link(spark, about, [film])] == [("b", None)]
    plain = article("film", url="https://en.example.org/a", key="glass harbour")
    assert [r.url[-1] for r in link(spark, [plain, *about], [film])] == ["b"]


def test_empty_key_joins_empty_key(spark):
    empty = ("(Untitled)", 1.0, 2000, 2.0, 1.0, 0.5, ["X"], ["Y"], "")
    arts = [("(x)", "http://e", "X", "", "")]
    assert [r.url for r in link(spark, arts, [empty])] == ["http://e"]


def test_pair_free_plan_agrees_with_the_steps_and_ignores_partitioning(spark):
    rows_ = [
        A_FILM,
        A_FILM,
        ("B", 1.0, 2001, 2.0, 1.0, 0.5, ["X"], [], "b"),
        ("C", 1.0, 2002, 4.0, 1.0, 0.25, [], ["Z"], "c"),
        ("C", 1.0, 2002, 4.0, 1.0, 0.25, [], ["Z"], "c"),
    ]
    arts = [
        ("A", "http://a(2008_film)", "x", "kelp", "2008_film"),
        ("A", "http://a", "x", "kelp", ""),
        ("B", "http://b(2001_film)", "x", "b", "2001_film"),
        ("B", "http://b(film)", "x", "b", "film"),
        ("C", "http://c", "x", "c", ""),
    ]
    f = spark.createDataFrame(rows_, FILM_SCHEMA)
    a = articles(spark, arts)
    fast = rows(link_records(f, a))
    assert fast == rows(link_records_stepwise(f, a))
    assert fast == rows(link_records(f.repartition(7), a.repartition(3).orderBy(F.rand(1))))


def test_candidate_join_keeps_films_without_articles(spark):
    f = films(spark, ("Lonely", 1.0, 2000, 2.0, 1.0, 0.5, ["X"], ["Y"], "lonely"))
    a = articles(spark, [("A", "http://a", "x", "kelp", ""), ("A", "http://b", "x", "kelp", "film")])
    pairs = ops.candidate_join(f, a).collect()
    assert sorted((p.title, p.url) for p in pairs if p.url) == [(A_FILM[0], "http://a"), (A_FILM[0], "http://b")]
    assert [p.url_type for p in pairs if p.title == "Lonely"] == [None]


def test_best_per_group_keeps_ties(spark):
    df = spark.createDataFrame(
        [("A", 1995, "u1", 2), ("A", 1995, "u2", 2), ("A", 1995, "u3", 1), (None, None, "u4", 0), ("B", None, "u5", 1)],
        "title string, year int, url string, score int",
    )
    got = sorted(r.url for r in ops.best_per_group(df).collect())
    assert got == ["u1", "u2", "u4", "u5"]


def test_dedup_subset_picks_smallest_url_then_abstract(spark):
    df = spark.createDataFrame([("k", "b", "x"), ("k", "a", "z"), ("k", "a", None)], "k string, url string, abstract string")
    got = ops.dedup_subset(df, ["k"]).collect()
    assert [(r.url, r.abstract) for r in got] == [("a", None)]


def test_salted_pairs_equal_plain_pairs(spark, data_dir):
    from cinelink.operators import skew
    from cinelink.plans.inputs import prepared_articles, prepared_films

    tables = f"{data_dir}/odd"
    f, a = prepared_films(spark, tables), prepared_articles(spark, tables)
    hot = skew.hot_key_buckets(a, "title_clean", 1000)
    assert hot, "the odd tables have hot title keys"
    plain = ops.candidate_join(f, a, partitions=1)
    salted = ops.candidate_join(f, a, partitions=1000)
    assert rows(salted) == rows(plain)


def test_buckets_of_hot_keys_hold_an_average_partition(spark):
    df = spark.createDataFrame([("hot",)] * 50 + [(f"k{i}",) for i in range(50)] + [(None,)] * 60, "k string")
    hot = spark.range(1).select(F.xxhash64(F.lit("hot"))).first()[0]
    assert [tuple(r) for r in skew.hot_key_buckets(df, "k", 10).collect()] == [(hot, 5)]
    assert skew.hot_key_buckets(df, "k", 2) is None and [r.parts for r in skew.hot_key_buckets(df, "k").collect()] == [4]


def test_salted_link_equals_plain_link(spark, data_dir):
    from cinelink.operators.linkage import film_candidates
    from cinelink.plans.inputs import prepared_articles, prepared_films

    tables = f"{data_dir}/odd"
    f, a = prepared_films(spark, tables), prepared_articles(spark, tables)
    assert skew.hot_key_buckets(f.select("title_clean"), "title_clean", 500), "the odd tables repeat titles"
    for partitions in (500, 500_000):
        assert rows(link_records(f, a, partitions=partitions)) == rows(link_records(f, a, partitions=1))
    salted = film_candidates(f, a, drop_incomplete=False, keep_unmatched=True, partitions=500)
    plain = film_candidates(f, a, drop_incomplete=False, keep_unmatched=True, partitions=1)
    assert rows(salted) == rows(plain)


def test_empty_inputs(spark):
    from cinelink.operators import reports

    no_films = spark.createDataFrame([], FILM_SCHEMA)
    no_articles = spark.createDataFrame([], ARTICLE_SCHEMA)
    assert link_records(no_films, articles(spark, [("A", "http://a", "x", "kelp", "")])).count() == 0
    assert link_records(films(spark), no_articles).count() == 0
    assert ops.candidate_join(films(spark), no_articles).count() == 1
    assert skew.hot_key_buckets(no_articles, "title_clean") is None
    assert reports.genre_report(link_records(no_films, no_articles)).count() == 0


def test_best_scored_pairs_are_not_moved_after_their_join(spark):
    f = films(spark).select("title", "year", "title_clean")
    made_up = [("Echo", 1991, "echo"), ("Echo", 1991, "echo"), ("Echo", None, "echo"), (None, 1991, "tide"), ("Reef", 2000, "reef")]
    f = spark.createDataFrame(made_up, f.schema)
    a = [("echo", f"u{i}", None, "1991_film" if i < 3 else "film" if i < 5 else None) for i in range(9)]
    a += [("tide", "v", "x", "band"), ("tide", "w", "x", None), ("reef", None, "x", "film")]
    a = spark.createDataFrame(a, "title_clean string, url string, abstract string, url_type string")
    got = ops.best_scored_pairs(f, a)
    scored = ops.with_match_score(ops.candidate_join(f, a.where("url is not null"), keep_unmatched=False))
    assert sorted(map(str, got.collect())) == sorted(map(str, ops.best_per_group(scored).select(*got.columns).collect()))
    assert got.count() == 2 * 3 + 2 + 2
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "title_clean" in next(line for line in plan.splitlines() if "Join" in line)
