"""Streamed genre totals against the report over the merged catalogue."""

from pyspark.sql import functions as F

from cinelink.operators.films import prepare_films
from cinelink.operators.reports import list_dimension_report
from cinelink.operators.updates import merge_latest
from cinelink.sources.catalogue import CATALOGUE_COLUMNS
from cinelink.streaming.totals import current_genre_totals, genre_totals_query
from tests.helpers import close


def same(got, want):
    got, want = ({r.genre: r for r in table.collect()} for table in (got, want))
    assert got.keys() == want.keys()
    for genre, r in want.items():
        assert all(close(got[genre][c], r[c]) for c in ("sum_budget", "sum_revenue", "ratio")), genre


def report(catalogue, deliveries):
    return list_dimension_report(prepare_films(merge_latest(catalogue, deliveries)), "genres", "genre")


def test_totals_equal_the_report_after_any_order_and_restarts(spark, scratch, data_dir):
    tables = {name: spark.read.parquet(f"{data_dir}/odd/{name}.parquet") for name in ("film_catalogue", "catalogue_updates")}
    empty = {name: table.where("false") for name, table in tables.items()}

    def run(name):
        streams = [spark.readStream.schema(t.schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/{n}") for n, t in tables.items()]
        genre_totals_query(*streams, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint")
        return current_genre_totals(spark, f"{scratch}/{name}")

    for name in tables:
        empty[name].write.parquet(f"{scratch}/{name}/start")
    assert run("totals").count() == 0
    # Half of the deliveries come before the catalogue, and each run restarts the query.
    split = F.pmod(F.xxhash64("id", "delivered_at"), F.lit(2))
    tables["catalogue_updates"].where(split == 0).write.parquet(f"{scratch}/catalogue_updates/a")
    run("totals")
    tables["film_catalogue"].write.parquet(f"{scratch}/film_catalogue/a")
    same(run("totals"), report(tables["film_catalogue"], tables["catalogue_updates"].where(split == 0)))
    tables["catalogue_updates"].where(split == 1).write.parquet(f"{scratch}/catalogue_updates/b")
    same(run("totals"), report(*tables.values()))
    same(run("totals"), report(*tables.values()))


def test_replaced_amounts_leave_nothing_behind(spark, scratch):
    """Made-up records: a huge amount is corrected, and a genre loses its only film."""

    def record(id_, genre, budget, at=None):
        row = dict.fromkeys(CATALOGUE_COLUMNS) | {
            "id": id_, "title": "T", "genres": f"[{{'id': 1, 'name': '{genre}'}}]", "production_companies": "[]", "budget": budget, "revenue": "0.3"
        }
        return tuple(row[c] for c in CATALOGUE_COLUMNS) + ((at,) if at else ())

    names = ", ".join(f"{c} string" for c in CATALOGUE_COLUMNS)
    start = spark.createDataFrame([record("1", "War", "1e40"), record("2", "War", "0.1"), record(None, "War", "7"), record("3", "Noir", "5")], names)
    later = [record("1", "War", "0.2", "2020-01-02"), record("3", "War", "n/a", "2020-01-01"), record("1", "Noir", "9", "2020-01-01")]
    deliveries = spark.createDataFrame(later, f"{names}, at string").select(*CATALOGUE_COLUMNS, F.col("at").cast("timestamp").alias("delivered_at"))
    for turn, rows in enumerate((deliveries.where("false"), deliveries)):
        if not turn:
            start.write.parquet(f"{scratch}/start")
        rows.write.parquet(f"{scratch}/later/{turn}")
        streams = [
            spark.readStream.schema(t.schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/{n}") for n, t in (("start", start), ("later", rows))
        ]
        genre_totals_query(*streams, f"{scratch}/totals", f"{scratch}/checkpoint")
    got = current_genre_totals(spark, f"{scratch}/totals").collect()
    assert [r.genre for r in got] == ["War"] and close(got[0].sum_budget, 7.3) and close(got[0].sum_revenue, 0.9)


def test_only_rows_that_can_count_keep_state(spark, scratch):
    """Made-up records: catalogue rows that validation drops are left out, and deliveries that it drops are not."""
    names = ", ".join(f"{c} string" for c in CATALOGUE_COLUMNS)

    def record(id_, budget):
        row = {"id": id_, "title": "T", "genres": "[{'id': 1, 'name': 'War'}]", "production_companies": "[]", "budget": budget, "revenue": "0"}
        return tuple(row.get(c) for c in CATALOGUE_COLUMNS)

    start = spark.createDataFrame([record("1", "5"), record("2", "0"), record("3", "n/a"), record("4", "7"), record(None, "0")], names)
    later = spark.createDataFrame([record("4", "0"), record("5", "n/a")], names).withColumn("delivered_at", F.lit("2020-01-01").cast("timestamp"))
    start.write.parquet(f"{scratch}/start")
    later.write.parquet(f"{scratch}/later")
    streams = [spark.readStream.schema(t.schema).parquet(f"{scratch}/{n}") for n, t in (("start", start), ("later", later))]
    query = genre_totals_query(*streams, f"{scratch}/totals", f"{scratch}/checkpoint")
    assert query.recentProgress[-1].stateOperators[0].numRowsTotal == 3
    same(current_genre_totals(spark, f"{scratch}/totals"), report(start, later))
