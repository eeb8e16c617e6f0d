"""Single-edit matching, clusters, profiles, heavy hitters and the film classifier."""

import itertools
from collections import Counter

from pyspark.sql import functions as F

from cinelink.operators import classify, fuzzy, profile
from cinelink.operators.articles import prepare_articles


def edit_distance(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


KEYS = ["echoes", "echoed", "echo", "echoess", "ecohes", "the lost cellar", "the lst cellar", "the last cellar", "ébène", "ebène", "aaaab", "aaab", "aaaaab"]


def test_one_edit_pairs_match_brute_force(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "k string")
    got = {(r.k, r.o) for r in fuzzy.one_edit_pairs(df, df.withColumnRenamed("k", "o"), "k", "o").collect()}
    expected = {
        (a, b) for a, b in itertools.product(KEYS, KEYS) if len(a) >= 5 and len(b) >= 5 and edit_distance(a, b) == 1
    }
    assert got == expected


def test_variant_clusters_match_union_find(spark):
    df = spark.createDataFrame([(k,) for k in KEYS + KEYS], "k string")
    got = {r.k: r.cluster for r in fuzzy.variant_clusters(df, "k").collect()}
    parent = {k: k for k in KEYS}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.product(KEYS, KEYS):
        if len(a) >= 5 and len(b) >= 5 and edit_distance(a, b) == 1:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for k in KEYS:
        members.setdefault(find(k), []).append(k)
    expected = {k: min(members[find(k)]) for k in KEYS}
    assert got == expected


def test_column_profile_matches_python(spark):
    data = [("a", None), ("a", " "), (None, "\t\n"), ("", "x")]
    df = spark.createDataFrame(data, "c1 string, c2 string")
    got = {r.column_name: (r.rows, r.nulls, r.blanks, r.distinct_values) for r in profile.column_profile(df).collect()}
    for i, name in enumerate(["c1", "c2"]):
        values = [d[i] for d in data]
        blanks = sum(1 for v in values if v is not None and v.strip(" \t\r\n") == "")
        assert got[name] == (4, values.count(None), blanks, len({v for v in values if v is not None}))


def test_heavy_hitters_rank_ties_by_key(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "b", "a", "c", None, None, None]], "k string")
    got = [(r.k, r.docs, r.rank) for r in profile.heavy_hitters(df, "k", 2).collect()]
    assert got == [("a", 2, 1), ("b", 2, 2)]


def test_classifier_held_out_accuracy(spark, data_dir):
    arts = prepare_articles(spark.read.parquet(f"{data_dir}/sf0.01/wiki_docs.parquet"))
    labelled = classify.labelled_articles(arts).withColumn("_h", F.abs(F.hash("url")) % 5)
    train, test = labelled.where(F.col("_h") != 0), labelled.where(F.col("_h") == 0)
    model = classify.film_article_model(train)
    scored = classify.score_articles(model, test).join(test.select("url", "label"), "url")
    counts = Counter((r.is_film, r.label == 1.0) for r in scored.collect())
    accuracy = (counts[(True, True)] + counts[(False, False)]) / sum(counts.values())
    majority = max(sum(v for k, v in counts.items() if k[1]), sum(v for k, v in counts.items() if not k[1])) / sum(counts.values())
    assert accuracy > max(0.8, majority)


def test_components_of_a_long_chain(spark):
    
    # A chain of 40 keys, each one substitution from the next.
    keys = [("k" + "a" * i + "b" * (40 - i)) for i in range(41)]
    vertices = spark.createDataFrame([(k,) for k in keys], "k string")
    edges = spark.createDataFrame(
        [(a, b) for a, b in zip(keys, keys[1:])] + [(b, a) for a, b in zip(keys, keys[1:])], "src string, dst string"
    )
    got = {r.k: r.label for r in fuzzy.connected_components(vertices, edges, "k").collect()}
    assert set(got.values()) == {min(keys)}
