"""The encyclopedia abstract dump as XML, one row per ``<doc>`` element."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# title, url and abstract, plus the section links nested as links.sublink[].
ABSTRACT_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("abstract", T.StringType(), True),
        T.StructField(
            "links",
            T.StructType(
                [
                    T.StructField(
                        "sublink",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("_linktype", T.StringType(), True),
                                    T.StructField("anchor", T.StringType(), True),
                                    T.StructField("link", T.StringType(), True),
                                ]
                            ),
                            True,
                        ),
                        True,
                    )
                ]
            ),
            True,
        ),
    ]
)

ROW_TAG = "doc"


def read_abstracts_xml(
    spark: SparkSession,
    path: str,
    schema: "T.StructType | None" = ABSTRACT_SCHEMA,
    sampling_ratio: float = 0.01,
    split_records: bool = False,
    keep_spaces: bool = True,
) -> DataFrame:
    """Read ``<doc>`` elements into rows.

    An explicit schema avoids the inference pass over the input; ``schema=None`` infers
    it from a ``sampling_ratio`` sample instead.

    ``split_records=True`` reads uncompressed input as text records cut at ``</doc>`` and
    parses each with ``from_xml``. A single large dump then spreads over as many tasks as
    it has file splits instead of one. It needs a schema and assumes the row element does
    not nest, self-close or appear inside CDATA.

    ``keep_spaces`` keeps the white space around element text, so values arrive exactly as
    written and cleaning stays the job of the preparation step.
    """
    options = {"rowTag": ROW_TAG, "ignoreSurroundingSpaces": str(not keep_spaces).lower()}
    if split_records:
        if schema is None:
            raise ValueError("split_records needs an explicit schema")
        close = f"</{ROW_TAG}>"
        text = spark.read.option("lineSep", close).text(path)
        body = F.regexp_extract(F.col("value"), r"(?s)(<" + ROW_TAG + r"[\s>].*)", 1)
        return (
            text.select(body.alias("body"))
            .where(F.col("body") != "")
            .select(F.from_xml(F.concat(F.col("body"), F.lit(close)), schema, options).alias("r"))
            .select("r.*")
        )
    reader = spark.read.format("xml").options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio)
    return reader.load(path)
