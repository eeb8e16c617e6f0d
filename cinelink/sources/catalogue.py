"""The film catalogue as a headed CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The catalogue's 24 columns, in file order.
CATALOGUE_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]

CATALOGUE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CATALOGUE_COLUMNS])


def read_catalogue_csv(
    spark: SparkSession,
    path: str,
    schema: "T.StructType | None" = None,
    multi_line: bool = False,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read a headed catalogue CSV as strings, without type inference.

    '"' is both the quote and the escape character, so a doubled quote inside a quoted
    value is a literal quote. Records are one line each by default, which keeps large
    files splittable; ``multi_line=True`` reads quoted line breaks at the cost of one task
    per file. Column names come from the header and every column is a string; pass
    ``schema`` (such as ``CATALOGUE_SCHEMA``) to impose names and types instead. Values
    are neither trimmed nor converted.

    An unquoted empty field is null and a quoted empty field ``""`` is empty text, so a
    file written from a table reads back as that table. ``empty_as_null=True`` reads both
    as null, Spark's default.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if not empty_as_null:
        # No field of a text file holds U+0000, so only unquoted empty fields become null.
        reader = reader.option("nullValue", "\u0000")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    return reader.csv(path)
