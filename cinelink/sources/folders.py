"""Tables kept as Parquet folders."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path`` and the path as it names it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever store it names."""
    files, place = file_system(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def replace_table_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` in place of the table there, which ``df`` may itself read.

    The new table is written whole beside the old one before the two change names, so a
    write that fails leaves the old table as it was. The old one stays beside the new as
    ``<path>.replaced-<id>`` until its owner removes it."""
    path = path.rstrip("/")
    run = uuid.uuid4().hex
    df.write.parquet(f"{path}.writing-{run}")
    files, target = file_system(df.sparkSession, path)
    moves = [(f"{path}.writing-{run}", path)]
    if files.exists(target):
        moves.insert(0, (path, f"{path}.replaced-{run}"))
    for old, new in moves:
        if not files.rename(file_system(df.sparkSession, old)[1], file_system(df.sparkSession, new)[1]):
            raise OSError(f"could not rename {old} to {new}")


def read_table_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a table kept as a Parquet folder."""
    return spark.read.parquet(path)
