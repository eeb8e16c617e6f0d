"""Tables published together, so that readers see all of one run or all of the run before.

Each run writes its tables into a numbered folder of its own and marks it complete last.
Readers take the complete folder with the highest number. A run that stops leaves a folder
without a mark, which nobody reads, and the next run takes a new number. Creating the mark is
one step in every store, so nothing depends on renaming folders. Older sets stay until their
owner removes them, so queries that still read them can finish.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinelink.sources.folders import file_system, read_table_folder

_MARK = "_COMPLETE"


def _set_numbers(spark: SparkSession, target: str, complete: bool) -> "list[int]":
    files, place = file_system(spark, target)
    if not files.exists(place):
        return []
    names = [s.getPath().getName() for s in files.listStatus(place)]
    numbers = sorted(int(n) for n in names if n.isdigit())
    return [n for n in numbers if not complete or files.exists(file_system(spark, f"{target}/{n}/{_MARK}")[1])]


def publish_table_set(
    spark: SparkSession, tables: "dict[str, DataFrame]", target: str, on_written: "Callable[[str], None] | None" = None
) -> None:
    """Write ``tables`` as one set that replaces the set at ``target`` once all are written.
    ``on_written`` is called with each table's name after its write."""
    target = target.rstrip("/")
    number = max(_set_numbers(spark, target, complete=False), default=0) + 1
    for name, table in tables.items():
        table.write.parquet(f"{target}/{number}/{name}")
        if on_written is not None:
            on_written(name)
    files, mark = file_system(spark, f"{target}/{number}/{_MARK}")
    files.create(mark, False).close()


def read_table_set(spark: SparkSession, target: str, names: "list[str]") -> "dict[str, DataFrame]":
    """The tables ``names`` of the newest complete set at ``target``."""
    target = target.rstrip("/")
    numbers = _set_numbers(spark, target, complete=True)
    if not numbers:
        raise FileNotFoundError(f"no complete set of tables at {target}")
    return {name: read_table_folder(spark, f"{target}/{numbers[-1]}/{name}") for name in names}
