"""Amounts as of report dates, totals for every split, daily links and delivery alerts, against brute force."""

import datetime
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from cinelink.operators.films import prepare_films
from cinelink.operators.linkage import link_records
from cinelink.plans import films, inputs, reports, updates
from cinelink.sources.bucketed import open_bucketed
from cinelink.sources.catalogue import CATALOGUE_COLUMNS
from cinelink.streaming import alerts, jobs, upsert
from tests.brute_force import read_any
from tests.helpers import close, freeze, rows

UTC = datetime.timezone.utc


def test_amounts_equal_a_lookup_in_the_history(spark, data_dir):
    place, dates = f"{data_dir}/odd", [datetime.date(2017, 7, 1) + datetime.timedelta(days=9 * i) for i in range(25)]
    history = updates.catalogue_history(spark, place).withColumns({c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect()
    want = set()
    for day, r in product(dates, history):
        start = int(datetime.datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp()) * 10**6
        if (r.valid_from is None or r.valid_from <= start) and (r.valid_to is None or r.valid_to > start):
            want.add((day, r.id, r.title))
    got = updates.amounts_as_of(spark, place, dates + dates[:3])
    assert rows(got, ["report_date", "id", "title"]) == Counter(want)
    one = updates.amounts_as_of(spark, place, dates[4:5])
    assert Counter(map(str, one.collect())) == Counter(map(str, got.where(F.col("report_date") == dates[4]).collect()))
    assert updates.amounts_as_of(spark, place, []).count() == 0


def test_cube_equals_sums_over_films(spark, data_dir):
    place = f"{data_dir}/odd"
    films_ = prepare_films(inputs.catalogue(spark, place), keep=("original_language",)).collect()
    sums = defaultdict(lambda: [0.0, 0.0])
    for f, by in product(films_, product([True, False], repeat=3)):
        for genre in (f.genres or []) if by[0] else [None]:
            total = sums[(*by, genre, f.year if by[1] else None, f.original_language if by[2] else None)]
            total[0] += f.budget
            total[1] += f.revenue
    got = {tuple(r)[:6]: r for r in reports.amounts_cube(spark, place).collect()}
    assert got.keys() == sums.keys()
    for key, (budget, revenue) in sums.items():
        r = got[key]
        assert close(r.sum_budget, budget) and close(r.sum_revenue, revenue) and close(r.ratio, budget / revenue if revenue else None)
    by_genre = {r.genre: r.sum_budget for r in films.catalogue_genre_report(spark, place).collect()}
    assert all(close(by_genre[k[3]], r.sum_budget) for k, r in got.items() if k[:3] == (True, False, False))


def test_each_day_links_like_a_catalogue_of_its_own(spark, data_dir):
    place = f"{data_dir}/odd"
    delivered = inputs.updates(spark, place).where("id is not null").collect()
    days = defaultdict(dict)
    for r in delivered:
        day, order = r.delivered_at.astimezone(UTC).date(), (-r.delivered_at.timestamp(), [(v is not None, v or "") for v in r[:24]])
        days[day][r.id] = min(days[day].get(r.id, (order, r)), (order, r), key=lambda x: x[0])
    arts, want = inputs.prepared_articles(spark, place).cache(), Counter()
    for day in sorted(days)[:12]:
        raw = spark.createDataFrame([tuple(r[:24]) for _, r in days[day].values()], ", ".join(f"{c} string" for c in CATALOGUE_COLUMNS))
        want.update((day, *map(freeze, r)) for r in link_records(prepare_films(raw), arts, partitions=1).collect())
    got = updates.links_by_day(spark, place)
    assert sum(want.values()) and rows(got.where(F.col("delivery_date") <= sorted(days)[11])) == want


def test_stored_articles_are_linked_where_they_lie(spark, data_dir, scratch):
    from cinelink.sources.bucketed import store_bucketed

    place, limit = f"{data_dir}/sf0.001", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    stored = store_bucketed(inputs.prepared_articles(spark, place), "title_clean", f"{scratch}/articles")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.schema)
    again = open_bucketed(spark, f"{scratch}/articles", schema, "title_clean", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in (stored, again):
            linked = updates.link_delivered_films(inputs.updates(spark, place), table)
            plan = linked._jdf.queryExecution().executedPlan().toString().splitlines()
            scan = next(i for i, line in enumerate(plan) if "bucketed_" in line)
            depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
            join = max(i for i in range(scan) if "Join" in plan[i] and depth(plan[i]) < depth(plan[scan]))
            assert "SortMergeJoin" in plan[join] and not any("Exchange" in line for line in plan[join:scan])
            assert rows(table) == rows(inputs.prepared_articles(spark, place))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _expected_alerts(deliveries, within):
    versions = defaultdict(dict)
    for r in deliveries:
        if r.id is not None:
            order = [(v is not None, v or "") for v in r[:24]]
            versions[r.id][r.delivered_at] = min(versions[r.id].get(r.delivered_at, (order, r)), (order, r), key=lambda x: x[0])
    out = set()
    for id_, found in versions.items():
        instants, last = sorted(found), None
        amounts = [tuple(str(read_any(found[at][1][c])) for c in ("budget", "revenue")) for at in instants]
        for i in range(1, len(instants)):
            if amounts[i] != amounts[i - 1]:
                if last is not None and instants[i] - last <= within:
                    out.add((id_, last, instants[i]))
                last = instants[i]
    return out


@pytest.mark.parametrize("days", [14, 60])
def test_alerts_don_t_depend_on_arrival_order_or_restarts(spark, data_dir, scratch, days):
    deliveries = spark.read.parquet(f"{data_dir}/sf0.1/catalogue_updates.parquet")
    within = datetime.timedelta(days=days)
    for i, part in enumerate(deliveries.randomSplit([0.2, 0.5, 0.3], seed=days)):
        part.union(part.limit(20)).coalesce(1).write.parquet(f"{scratch}/in/part={i}")
        # A fresh query per part: each run resumes from the checkpoint and its state.
        stream = spark.readStream.schema(deliveries.schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        alerts.delivery_alerts_query(stream, f"{scratch}/out", f"{scratch}/checkpoint", within)
    got = alerts.current_alerts(upsert.read_upserted(spark, f"{scratch}/out", ["id"]))
    want = _expected_alerts(deliveries.collect(), within)
    assert want and rows(got, ["id", "previous_change", "changed_at"]) == Counter(want)


def test_late_delivery_withdraws_an_alert():
    day = 86_400_000_000
    changes = {0: ["1", "1", []], 5 * day: ["2", "1", []], 9 * day: ["3", "1", []]}
    assert [a["changed_at"] for a in alerts.close_changes(changes, 7 * day)] == [9 * day]
    assert alerts.close_changes({**changes, 8 * day: ["3", "1", []], 1 * day: ["2", "1", []], 5 * day: ["2", "1", []]}, 6 * day) == []
    assert [a["budget"] for a in alerts.close_changes({0: ["NaN", None, []], 1: ["NaN", None, []], 2: [None, None, []], 3: ["NaN", None, []]}, 1)] == ["NaN"]


def test_stream_table_stays_as_small_as_its_keys(spark, scratch):
    write = upsert.upsert_batch(scratch, ["k"], whole_every=3)
    for batch in range(11):
        write(spark.createDataFrame([(k, batch) for k in (batch % 4, 9)] + [(None, batch)], "k int, v int"), batch)
        assert rows(upsert.read_upserted(spark, scratch, ["k"])) == Counter(
            {(k, max(b for b in range(batch + 1) if b % 4 == k)): 1 for k in range(min(batch + 1, 4))} | {(9, batch): 1, (None, batch): 1}
        )
    left = spark.read.parquet(scratch).select("batch_id").distinct().count()
    assert left <= 6
    # A batch that is replayed after a restart changes nothing.
    before = rows(upsert.read_upserted(spark, scratch, ["k"]))
    upsert.upsert_batch(scratch, ["k"], whole_every=3)(spark.createDataFrame([(2, 10), (9, 10), (None, 10)], "k int, v int"), 10)
    assert rows(upsert.read_upserted(spark, scratch, ["k"])) == before
