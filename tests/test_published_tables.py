"""Publishing sets and marts of linked films, relinking after deliveries, and revenue estimates."""

import datetime
import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from cinelink.operators.films import prepare_films
from cinelink.operators.linkage import LINKED_COLUMNS, link_records
from cinelink.operators.revenue import estimate_revenue
from cinelink.operators.updates import merge_latest
from cinelink.plans import films, inputs, linkage, reports, updates
from cinelink.sources.folders import replace_table_folder
from cinelink.sources.table_sets import publish_table_set, read_table_set
from tests.helpers import rows


def test_readers_see_one_whole_set(spark, scratch):
    def tables(run):
        return {"a": spark.range(run), "b": spark.range(run)}

    def seen():
        return [t.count() for t in read_table_set(spark, f"{scratch}/set", ["a", "b"]).values()]

    def stop(name):
        raise InterruptedError(name)

    with pytest.raises(FileNotFoundError):
        seen()
    publish_table_set(spark, tables(1), f"{scratch}/set")
    with pytest.raises(InterruptedError):
        publish_table_set(spark, tables(2), f"{scratch}/set", stop)
    assert seen() == [1, 1]
    publish_table_set(spark, tables(3), f"{scratch}/set")
    assert seen() == [3, 3]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_mart_holds_the_linked_films(spark, data_dir, scratch, tables):
    mart = reports.film_mart(spark, f"{data_dir}/{tables}", scratch)
    assert rows(mart, LINKED_COLUMNS) == rows(linkage.linked_films(spark, f"{data_dir}/{tables}"), LINKED_COLUMNS)
    assert mart.select("film_id").distinct().count() == mart.count()


@pytest.mark.parametrize("tables,day", [("sf0.01", (2017, 10, 1)), ("odd", (2017, 12, 1)), ("odd", (2030, 1, 1)), ("odd", (2000, 1, 1))])
def test_relinking_equals_linking_everything(spark, data_dir, scratch, tables, day):
    place, last_run = f"{data_dir}/{tables}", datetime.datetime(*day, tzinfo=datetime.timezone.utc)
    known = inputs.updates(spark, place).where(F.col("delivered_at") <= F.lit(last_run))
    before = prepare_films(merge_latest(inputs.catalogue(spark, place), known))
    replace_table_folder(link_records(before, inputs.prepared_articles(spark, place)), f"{scratch}/linked")
    want = rows(updates.relinked_films(spark, place))
    for _ in range(2):
        assert rows(updates.relink_deliveries(spark, place, f"{scratch}/linked", last_run)) == want


def test_revenue_estimates_beat_the_median(spark, data_dir):
    got = films.estimated_revenues(spark, f"{data_dir}/sf0.1").collect()
    assert all(0 < r.estimated_revenue < math.inf for r in got)
    known = [r for r in got if r.revenue > 0]
    middle = median(r.revenue for r in known)

    def error(estimate):
        return median(abs(math.log(estimate(r) / r.revenue)) for r in known)

    assert len(known) >= 1000 and error(lambda r: r.estimated_revenue) < 0.9 * error(lambda r: middle)


def test_revenue_is_estimated_without_the_film_itself(spark):
    row = ("A", None, 100.0, 7.0, "a", None)
    one = spark.createDataFrame([row, row], "title string, release_date string, budget double, revenue double, title_clean string, year int")
    assert {r.estimated_revenue for r in estimate_revenue(one).collect()} == {100.0}
    assert estimate_revenue(one.where("false")).count() == 0
