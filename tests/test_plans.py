"""The physical plans: pruning and pushdown at the scan, no Python in the hot path, and
the pair-free linkage."""

import re

from cinelink.operators.linkage import candidate_join
from cinelink.plans import films, linkage, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_prunes_columns_and_has_no_shuffle(spark, data_dir):
    plan = plan_text(films.films(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert sorted(f.split("#")[0] for f in read.split(",")) == sorted(
        ["title", "genres", "production_companies", "release_date", "budget", "revenue", "vote_average"]
    )
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scan).group(1)
    assert {"IsNotNull(title)", "IsNotNull(genres)", "IsNotNull(production_companies)"} <= set(pushed.split(", "))
    assert "Exchange" not in plan


def test_linkage_runs_without_python_and_joins_once(spark, data_dir):
    df = linkage.linked_films(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    physical = plan_text(df)
    assert "EvalPython" not in physical and "PythonUDF" not in physical


def test_top_k_is_planned_as_take_ordered(spark, data_dir):
    plan = plan_text(reports.top_films(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_pairs_of_an_article_stand_together(spark):
    """Made-up rows of one title. Each article's text follows itself, so written pairs compress."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        films = spark.range(20).selectExpr("if(id < 0, '', 'echo') as title_clean", "id as film")
        articles = spark.range(300).selectExpr("if(id < 0, '', 'echo') as title_clean", "concat('u', id) as url", "'x' as abstract", "'film' as url_type")
        urls = [r.url for r in candidate_join(films, articles, partitions=1).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert len(urls) == 20 * 300 and sum(a != b for a, b in zip(urls, urls[1:])) == 299
