"""A keyed result table maintained from a streaming query in update mode.

Each micro-batch's changed keys are written to their own ``batch_id=<n>`` folder with
overwrite, from ``foreachBatch``. A batch replayed after a restart rewrites the same
folder, so replays neither lose nor duplicate rows. Reading the table takes, per key, the
row of the greatest batch: the current value.

Every ``WHOLE_EVERY`` batches the whole table is written beside the log. Readers start from the
newest complete one and add only the batches after it, so a read costs as much as the table
has keys, however many batches have come. Older folders that the running query wrote itself
are then removed; the last whole table and its log stay for queries that still read them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.sources.folders import file_system

BATCH = "batch_id"
# Batches from one whole table to the next.
WHOLE_EVERY = 20
_WHOLE = "_whole"


def upsert_batch(path: str, keys: "list[str]", whole_every: int = WHOLE_EVERY) -> "callable":
    """A ``foreachBatch`` function writing each batch's updated rows under ``path``."""
    path = path.rstrip("/")
    written: "dict[str, int]" = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = f"{path}/{BATCH}={batch_id}"
        batch.write.mode("overwrite").parquet(log)
        written[log] = batch_id
        if batch_id % whole_every != whole_every - 1:
            return
        whole = f"{path}/{_WHOLE}/{batch_id}"
        before = newest_table(spark, f"{path}/{_WHOLE}", batch_id)
        _current(spark, path, keys, batch_id).write.mode("overwrite").parquet(whole)
        written[whole] = batch_id
        for folder, number in list(written.items()):
            if before is not None and number < before:
                files, place = file_system(spark, folder)
                files.delete(place, True)
                del written[folder]

    return write


def _folders(spark: SparkSession, path: str, prefix: str = "") -> "list[int]":
    files, place = file_system(spark, path)
    names = [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []
    return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix) and n.removeprefix(prefix).isdigit())


def newest_table(spark: SparkSession, path: str, below: "int | None" = None) -> "int | None":
    """The greatest number (under ``below``) that names a completely written table in ``path``."""
    for number in reversed(_folders(spark, path)):
        files, mark = file_system(spark, f"{path}/{number}/_SUCCESS")
        if (below is None or number < below) and files.exists(mark):
            return number
    return None


def _current(spark: SparkSession, path: str, keys: "list[str]", below: "int | None" = None) -> DataFrame:
    whole = newest_table(spark, f"{path}/{_WHOLE}", below)
    later = [f"{path}/{BATCH}={n}" for n in _folders(spark, path, f"{BATCH}=") if whole is None or n > whole]
    tables = [spark.read.option("basePath", path).parquet(*later)] if later else []
    if whole is not None:
        tables.append(spark.read.parquet(f"{path}/{_WHOLE}/{whole}").withColumn(BATCH, F.lit(whole)))
    log = tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])
    cols = [c for c in log.columns if c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), BATCH).alias("_v"))
    return latest.select("_v.*")


def read_upserted(spark: SparkSession, path: str, keys: "list[str]") -> DataFrame:
    """The current row per key: the one written by the latest batch. An aggregate that keeps one
    row per key, so a key's history is combined map-side."""
    return _current(spark, path.rstrip("/"), keys)


def compact(spark: SparkSession, path: str, keys: "list[str]", snapshot: str) -> None:
    """Write the current rows to ``snapshot`` as a table of its own."""
    read_upserted(spark, path, keys).write.mode("overwrite").parquet(snapshot)
