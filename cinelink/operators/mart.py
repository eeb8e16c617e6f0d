"""Linked films as joinable tables without list columns, and back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# List columns of a linked film, each with the table of its elements and their column there.
LISTS = {"genres": ("film_genres", "genre"), "production_companies": ("film_production_companies", "production_company")}
MART_TABLES = ["films", *[table for table, _ in LISTS.values()]]


def mart_tables(films: DataFrame) -> "dict[str, DataFrame]":
    """``films`` (with ``film_id``) without its lists, and one table per list with a row per
    element: ``film_id``, ``position`` from 1 and the element, nulls and repeats kept."""
    tables = {"films": films.drop(*LISTS)}
    for column, (table, element) in LISTS.items():
        rows = films.select("film_id", F.posexplode(column).alias("position", element))
        tables[table] = rows.withColumn("position", F.col("position") + 1)
    return tables


def films_from_mart(tables: "dict[str, DataFrame]") -> DataFrame:
    """The films with their lists put together again; a film without elements has an empty list."""
    films = tables["films"]
    for column, (table, element) in LISTS.items():
        ordered = F.array_sort(F.collect_list(F.struct("position", element)))
        lists = tables[table].groupBy("film_id").agg(F.transform(ordered, lambda x: x.getField(element)).alias(column))
        films = films.join(lists, "film_id", "left").withColumn(column, F.coalesce(column, F.array().cast("array<string>")))
    return films
