"""Column expressions on hand-written edge cases, with ANSI mode on and off."""

import pytest

from cinelink import functions as X


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def evaluate(spark, values, expr, dtype="string"):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.select(expr).collect()]


def test_read_number(spark, ansi):
    values = ["1e6", "0.5", " 250000", "12,000,000", "NaN", "Infinity", "-Infinity", "5d", "n/a", "", None, "2500000000", "-1", "\t7\n", "inf", "0x10"]
    got = evaluate(spark, values, X.read_number("v"))
    assert got[:3] == [1e6, 0.5, 250000.0]
    assert got[3] is None
    assert got[4] != got[4]  # NaN
    assert got[5:7] == [float("inf"), float("-inf")]
    assert got[7:11] == [None, None, None, None]
    assert got[11:14] == [2500000000.0, -1.0, 7.0]
    assert got[14:] == [None, None]


def test_finite_amount_rejects_special_and_negative(spark, ansi):
    values = ["NaN", "Infinity", "-1", "1e400", "0", "0.5", "-0", "1e6"]
    assert evaluate(spark, values, X.finite_amount("v")) == [None, None, None, None, 0.0, 0.5, -0.0, 1e6]


def test_guarded_ratio(spark, ansi):
    df = spark.createDataFrame(
        [(1.0, 2.0), (0.0, 2.0), (1.0, 0.0), (None, 2.0), (float("nan"), 1.0), (1.0, float("inf"))], "b double, r double"
    )
    got = [r[0] for r in df.select(X.guarded_ratio("b", "r")).collect()]
    assert got == [0.5, None, None, None, None, None]


def test_ratio_of_sums(spark, ansi):
    df = spark.createDataFrame([(0.0, 2.0), (1.0, 0.0), (3.0, 4.0)], "b double, r double")
    assert [r[0] for r in df.select(X.ratio_of_sums("b", "r")).collect()] == [0.0, None, 0.75]


def test_release_year(spark, ansi):
    values = ["1995", "1995-3", "1995-03-04", "2001-02-30", "0000-00-00", "05/12/1999", "TBA", " 1999-01-02 ", "1999-01-02 junk", "1999-1-1", "-02-30", "12345-01-01", None, "unknown"]
    got = evaluate(spark, values, X.release_year("v"))
    assert got == [1995, 1995, 1995, None, None, None, None, 1999, None, 1999, None, None, None, None]


def test_title_key(spark, ansi):
    # Made-up titles covering bracket and white-space cases.
    values = ["A (x) B", "Film (Redux)", "(x)", "a (b (c) d) e", "open ( bracket", "\tTab", "ÉCOLE", "Mr. Smith's", None, "  Padded (Cut)  "]
    got = evaluate(spark, values, X.title_key("v"))
    assert got == ["a  b", "film", "", "a  d) e", "open ( bracket", "\ttab", "école", "mr. smith's", None, "padded"]


def test_strip_parentheticals_keeps_case(spark):
    assert evaluate(spark, ["A (x) B ", "(whole)"], X.strip_parentheticals("v")) == ["A  B", ""]


def test_lowercase_unicode(spark):
    assert evaluate(spark, ["ΣΑΣ", "ABC", "ß"], X.lowercase("v")) == ["σασ", "abc", "ß"]
    assert len(set(evaluate(spark, ["ΟΔΟΣ", "οδοσ", "οδος"], X.title_key("v")))) == 1


def test_strip_prefix(spark):
    values = ["Wikipedia: Tide (2004 film)", "Wikipedia:  Two", "Wikipedia:\tTab", "Wikipedia:NoSpace", "wikipedia: lower", " Wikipedia: lead", "Wikipedia: \xa0Nbsp"]
    got = evaluate(spark, values, X.strip_prefix("v"))
    assert got == ["Tide (2004 film)", "Two", "Tab", "Wikipedia:NoSpace", "wikipedia: lower", " Wikipedia: lead", "\xa0Nbsp"]


def test_url_qualifier(spark):
    values = [
        "https://x.org/wiki/Tide_(2004_film)", "https://x.org/wiki/Tide", "https://x.org/wiki/Tide_%28film%29",
        None, "https://x.org/wiki/A_(b(c)d)", "https://x.org/wiki/Open_(only", "https://x.org/wiki/X_(Film)",
    ]
    assert evaluate(spark, values, X.url_qualifier("v")) == ["2004_film", "", "", None, "b(c", "", "Film"]


def test_text_around_a_list_gives_null(spark, ansi):
    item = "{'id': 1, 'name': 'a'}"
    after = [", 'more': 2", "]", "]]", "}", "]}", " x", f", {item}", ", 'end': 1", ","]
    assert evaluate(spark, [f"[{item}]{more}" for more in after], X.parse_json_list("v")) == [None] * len(after)
    assert evaluate(spark, [f"{item}{more}" for more in after], X.parse_json_list("v")) == [None] * len(after)
    padded = evaluate(spark, [f"\t{item}", f"\n [{item}]\t", f" {item}\n"], X.parse_json_list("v"))
    assert [[tuple(e) for e in items] for items in padded] == [[(1, "a")]] * 3


def test_parse_json_list(spark, ansi):
    values = [
        "[{'id': 18, 'name': 'Drama'}, {'id': 10, 'name': 'Drama'}]",
        "{'id': 1, 'name': 'Solo'}",
        "[{'id': 1}]",
        "[{'name': 'Studio', 'id': 'x'}]",
        "None",
        "junk",
        "[{'id': 1, 'name': None}]",
        "[{'id': 1, 'name': 'a\\xa0b'}]",
        "[]",
        """[{'name': "Children's", 'id': 3}]""",
        None,
    ]
    got = evaluate(spark, values, X.parse_json_list("v"))
    as_pairs = [None if g is None else [(e.id, e.name) for e in g] for g in got]
    assert as_pairs == [
        [(18, "Drama"), (10, "Drama")],
        [(1, "Solo")],
        [(1, None)],
        [(None, "Studio")],
        None,
        None,
        None,
        None,
        [],
        [(3, "Children's")],
        None,
    ]


def test_match_score(spark):
    df = spark.createDataFrame(
        [("1995_film", 1995), ("film", 1995), ("1995_American_film", 1995), ("Film", 1995), ("film", None), ("1995_film", None), (None, 1995), ("", 1995)],
        "q string, y int",
    )
    got = [r[0] for r in df.select(X.match_score("q", "y")).collect()]
    assert got == [2, 1, 0, 0, 1, 0, 0, 0]


def test_expected_qualifier(spark):
    df = spark.createDataFrame([(1995,), (None,), (999,)], "y int")
    assert [r[0] for r in df.select(X.expected_qualifier("y")).collect()] == ["1995_film", None, "999_film"]


@pytest.mark.parametrize("text,expected", [("1,5", None), ("+3", 3.0), (".5", 0.5), ("5.", 5.0)])
def test_number_forms(spark, text, expected):
    assert evaluate(spark, [text], X.read_number("v")) == [expected]
