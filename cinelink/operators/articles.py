"""Cleaning of abstract documents. No row is dropped and no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelink.functions import strip_prefix, title_key, trim_spaces, url_qualifier

PREPARED_ARTICLE_COLUMNS = ["title", "url", "abstract", "title_clean", "url_type"]


def trim_strings(df: DataFrame, columns: "tuple[str, ...]" = ("title", "url", "abstract")) -> DataFrame:
    """Trim leading and trailing U+0020 spaces from ``columns``; other white space stays."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def _cleaned_columns() -> list:
    title = strip_prefix(trim_spaces("title"))
    url = trim_spaces("url")
    return [
        title.alias("title"),
        url.alias("url"),
        trim_spaces("abstract").alias("abstract"),
        title_key(title).alias("title_clean"),
        url_qualifier(url).alias("url_type"),
    ]


def clean_articles(df: DataFrame, keep: "tuple[str, ...]" = ("links",)) -> DataFrame:
    """Trim title, url and abstract, strip the title prefix, add ``title_clean`` and
    ``url_type``; the columns in ``keep`` pass through untouched."""
    return df.select(*_cleaned_columns(), *[F.col(c) for c in keep if c in df.columns])


def prepare_articles(df: DataFrame, *more: Column) -> DataFrame:
    """The five prepared article columns, one row per document, repeats kept; then ``more``
    columns made from the document as it came."""
    return df.select(*_cleaned_columns(), *more)
