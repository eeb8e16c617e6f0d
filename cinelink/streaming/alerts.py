"""Alerts on catalogue ids whose amounts change twice within a short time.

The stream keeps every version of an id as state, because a delivery may arrive however late
and must then count as if it had come in time. So there is no watermark and no timer: each
batch works out the alerts of the ids that it touches anew, from all their versions, and
replaces what the alert table says about them. An alert that a late delivery disproves
disappears.
"""

import datetime
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cinelink.functions import read_number
from cinelink.sources.catalogue import CATALOGUE_COLUMNS
from cinelink.streaming.upsert import upsert_batch

# Changes no further apart than this raise an alert.
WITHIN = datetime.timedelta(days=14)

_ALERT = "struct<previous_change:bigint,changed_at:bigint,budget:string,revenue:string>"


def close_changes(versions: "dict[int, list]", within: int) -> "list[dict]":
    """The changes that follow the previous one by at most ``within`` microseconds.

    ``versions`` maps instants to [budget, revenue, row]; the first version is no change."""
    alerts, last, before = [], None, None
    for at in sorted(versions):
        amounts = versions[at][:2]
        if before is not None and amounts != before:
            if last is not None and at - last <= within:
                alerts.append({"previous_change": last, "changed_at": at, "budget": amounts[0], "revenue": amounts[1]})
            last = at
        before = amounts
    return alerts


def _smaller(a: list, b: list) -> list:
    """The one whose row comes first in column order, nulls before texts."""
    order = lambda version: [(value is not None, value or "") for value in version[2]]
    return min(a, b, key=order)


def delivery_alerts_query(
    deliveries: DataFrame, out: str, checkpoint: str, within: datetime.timedelta = WITHIN, available_now: bool = True
) -> StreamingQuery:
    """Keep the alerts of each id current at ``out``. Null ids are ignored; of rows that compete
    for one instant the smallest in column order counts."""
    limit = within // datetime.timedelta(microseconds=1)

    def update(key: tuple, frames: "Iterator[pd.DataFrame]", state: GroupState) -> "Iterator[pd.DataFrame]":
        versions = {int(at): version for at, version in json.loads(state.get[0]).items()} if state.exists else {}
        for frame in frames:
            for at, budget, revenue, row in zip(frame["at"], frame["budget"], frame["revenue"], frame["row"]):
                new = [budget, revenue, json.loads(row)]
                versions[at] = _smaller(versions[at], new) if at in versions else new
        state.update((json.dumps(versions),))
        yield pd.DataFrame({"id": [key[0]], "alerts": [json.dumps(close_changes(versions, limit))]})

    # Amounts travel as text, in which a null and a NaN differ; adding zero makes -0 a plain 0.
    amounts = [(read_number(c) + F.lit(0.0)).cast("string").alias(c) for c in ("budget", "revenue")]
    row = F.to_json(F.array(*CATALOGUE_COLUMNS)).alias("row")
    versions = deliveries.where("id is not null").select("id", F.unix_micros("delivered_at").alias("at"), *amounts, row)
    alerts = versions.groupBy("id").applyInPandasWithState(
        update, "id string, alerts string", "versions string", "update", GroupStateTimeout.NoTimeout
    )
    writer = alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert_batch(out, ["id"]))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def current_alerts(table: DataFrame) -> DataFrame:
    """One row per alert of the alert ``table`` (id, alerts)."""
    rows = table.select("id", F.explode(F.from_json("alerts", f"array<{_ALERT}>")).alias("of"))
    return rows.select(
        "id", F.timestamp_micros("of.previous_change").alias("previous_change"), F.timestamp_micros("of.changed_at").alias("changed_at"),
        F.col("of.budget").cast("double").alias("budget"), F.col("of.revenue").cast("double").alias("revenue"),
    )
