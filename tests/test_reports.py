"""Reports and rankings on hand-written rows."""

from cinelink.operators import reports


def test_genre_totals(spark):
    # A film counts in each of its genres; the cheapest revenue comes first.
    films = [(["Noir", "Heist"], 12.0, 16.0), (["Heist", "Noir", "Dance"], 3.0, 48.0), (["Dance"], 7.0, 2.0), ([], 9.0, 9.0)]
    df = spark.createDataFrame(films, "genres array<string>, budget double, revenue double")
    got = {r.genre: (r.sum_budget, r.sum_revenue, r.ratio) for r in reports.genre_report(df).collect()}
    assert got == {"Dance": (10.0, 50.0, 0.2), "Noir": (15.0, 64.0, 15 / 64), "Heist": (15.0, 64.0, 15 / 64)}
    assert next(iter(got)) == "Dance"


def test_company_totals_with_repeats_nulls_and_zero_revenue(spark):
    df = spark.createDataFrame(
        [(["P", "P", None], 1.0, 0.0), (["Q"], 0.0, 4.0)],
        "production_companies array<string>, budget double, revenue double",
    )
    got = [tuple(r) for r in reports.company_report(df).collect()]
    assert got[:2] in ([("P", 2.0, 0.0, None), (None, 1.0, 0.0, None)], [(None, 1.0, 0.0, None), ("P", 2.0, 0.0, None)])
    assert got[2] == ("Q", 0.0, 4.0, 0.0)


def test_top_k_breaks_ties_by_title(spark):
    df = spark.createDataFrame(
        [("b", 1.0, 2000, 1.0, "5", 1.0, ["x"], "u", "a"), ("a", 1.0, 2000, 1.0, "5", 1.0, ["x"], "u", "a"), ("c", 1.0, 2000, 2.0, "5", 0.5, ["x"], "u", "a")],
        "title string, budget double, year int, revenue double, rating string, ratio double, production_companies array<string>, url string, abstract string",
    )
    assert [r.title for r in reports.top_k_by_ratio(df, k=2).collect()] == ["a", "b"]


def test_sorts_place_nulls(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "ratio double")
    assert [r.ratio for r in reports.sort_asc(df).collect()] == [None, 1.0, 3.0]
    assert [r.ratio for r in reports.sort_desc(df).collect()] == [3.0, 1.0, None]
