"""The input tables and their prepared forms."""

from pyspark.sql import DataFrame, SparkSession

from cinelink.operators.articles import prepare_articles
from cinelink.operators.films import prepare_films
from cinelink.sources.tables import load_table

CATALOGUE = "film_catalogue"
ABSTRACTS = "wiki_docs"
UPDATES = "catalogue_updates"


def catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw film catalogue rows."""
    return load_table(spark, tables_dir, CATALOGUE)


def abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw abstract documents."""
    return load_table(spark, tables_dir, ABSTRACTS)


def updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The later catalogue deliveries, with their delivery instants."""
    return load_table(spark, tables_dir, UPDATES)


def prepared_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, typed films (repeats kept)."""
    return prepare_films(catalogue(spark, tables_dir))


def prepared_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned abstract documents with their title key and URL qualifier."""
    return prepare_articles(abstracts(spark, tables_dir))
