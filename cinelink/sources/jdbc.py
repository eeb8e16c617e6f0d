"""Relational tables over JDBC.

The connection's user, password and host come from the environment, as they do for the
published tables: ``POSTGRES_USER``, ``POSTGRES_PASSWORD`` and ``POSTGRES_HOST``. PostgreSQL
stores lists natively; for databases without array columns the writer can store them as
JSON text and the reader decodes them again.
"""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    properties: dict


def jdbc_connection(
    database: str = "",
    port: int = 5432,
    driver: str = "org.postgresql.Driver",
    env: "dict | None" = None,
) -> JdbcConnection:
    """Build a PostgreSQL connection from ``POSTGRES_USER``, ``POSTGRES_PASSWORD`` and
    ``POSTGRES_HOST`` in the environment."""
    env = os.environ if env is None else env
    host = env.get("POSTGRES_HOST", "localhost")
    props = {"driver": driver}
    if env.get("POSTGRES_USER") is not None:
        props["user"] = env["POSTGRES_USER"]
    if env.get("POSTGRES_PASSWORD") is not None:
        props["password"] = env["POSTGRES_PASSWORD"]
    return JdbcConnection(url=f"jdbc:postgresql://{host}:{port}/{database}", properties=props)


def _arrays_to_json(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_jdbc(
    df: DataFrame,
    table: str,
    connection: JdbcConnection,
    mode: str = "overwrite",
    arrays_as_json: bool = False,
    max_connections: int = 8,
) -> None:
    """Write ``df`` to ``table``; ``overwrite`` replaces the table.

    ``max_connections`` caps the number of partitions writing at once, so a wide cluster
    does not open one connection per task against a single database."""
    out = _arrays_to_json(df) if arrays_as_json else df
    props = dict(connection.properties)
    props["numPartitions"] = str(max_connections)
    out.write.mode(mode).jdbc(url=connection.url, table=table, properties=props)


def read_jdbc(
    spark: SparkSession,
    table: str,
    connection: JdbcConnection,
    json_arrays: "dict[str, str] | None" = None,
) -> DataFrame:
    """Read ``table`` back; ``json_arrays`` maps column names to the array type to decode."""
    df = spark.read.jdbc(url=connection.url, table=table, properties=dict(connection.properties))
    for name, dtype in (json_arrays or {}).items():
        df = df.withColumn(name, F.from_json(F.col(name), dtype))
    return df
