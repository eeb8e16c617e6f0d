"""Set difference, multiset reconciliation and the latest-delivery merge."""

import datetime
from cinelink.operators.updates import merge_latest
from tests.helpers import rows


def ts(day, second=0):
    return datetime.datetime(2017, 7, day, 0, 0, second)


def test_merge_latest_wins_with_ties_and_null_ids(spark):
    catalogue = spark.createDataFrame(
        [("1", "old"), ("1", "old"), ("2", "keep"), (None, "no id"), (None, "no id")], "id string, title string"
    )
    updates = spark.createDataFrame(
        [
            ("1", "late but older", ts(1)),
            ("1", "newest b", ts(3)),
            ("1", "newest a", ts(3)),
            ("3", "new film", ts(2)),
            (None, "ignored", ts(5)),
        ],
        "id string, title string, delivered_at timestamp",
    )
    got = rows(merge_latest(catalogue, updates))
    assert got == {("1", "newest a"): 1, ("2", "keep"): 1, (None, "no id"): 2, ("3", "new film"): 1}
