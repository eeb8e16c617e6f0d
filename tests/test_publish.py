"""The publish job from Parquet tables, and SQL over what it published."""

from pyspark.sql import functions as F

from cinelink.plans import reports
from cinelink.plans.publish import (
    publish_from_tables, publish_linked_films, published_row_counts, published_tables, run_published_sql,
)
from tests.helpers import rows


def test_published_tables_equal_the_jobs(spark, scratch, data_dir):
    tables = f"{data_dir}/odd"
    counts = publish_from_tables(spark, tables, f"{scratch}/pub")
    published = published_tables(spark, f"{scratch}/pub")
    assert rows(published["movies_all"]) == rows(reports.all_films_by_ratio(spark, tables))
    assert rows(published["movies"]) == rows(reports.top_films(spark, tables))
    assert rows(published["top_genres"]) == rows(reports.genres_report(spark, tables))
    assert rows(published["top_production_companies"]) == rows(reports.companies_report(spark, tables))
    assert counts["linked_films"] == published["movies_all"].count()
    assert counts["raw_films"] == spark.read.parquet(f"{tables}/film_catalogue.parquet").count()
    stage = {r.stage: r.n for r in reports.stage_row_counts(spark, tables).collect()}
    assert {k: counts[k] for k in stage} == stage
    # A second run replaces every table instead of appending to it.
    publish_from_tables(spark, tables, f"{scratch}/pub")
    again = {r.table_name: r.row_count for r in published_row_counts(spark, f"{scratch}/pub").collect()}
    assert again["movies_all"] == counts["linked_films"]


def test_each_raw_row_is_read_once(spark, scratch, data_dir):
    read = {}

    def counted(name):
        table = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
        seen = read[name] = spark.sparkContext.accumulator(0)

        def count(rows):
            for row in rows:
                seen.add(1)
                yield row

        return spark.createDataFrame(table.rdd.mapPartitions(count), table.schema), table.count()

    (films, raw_films), (docs, raw_docs) = counted("film_catalogue"), counted("wiki_docs")
    counts = publish_linked_films(spark, films, docs, f"{scratch}/pub")
    assert counts["raw_films"] == raw_films
    assert {name: seen.value for name, seen in read.items()} == {"film_catalogue": raw_films, "wiki_docs": raw_docs}
    assert rows(published_tables(spark, f"{scratch}/pub")["movies_all"]) == rows(reports.all_films_by_ratio(spark, f"{data_dir}/odd"))


def test_linked_films_are_counted_before_tables_are_written(spark, scratch, data_dir, caplog):
    films, docs = (spark.read.parquet(f"{data_dir}/odd/{name}.parquet") for name in ("film_catalogue", "wiki_docs"))
    strangers = films.withColumn("title", F.concat("title", F.lit(" without any article")))
    for name, raw in {"some": films, "none": strangers}.items():
        caplog.clear()
        with caplog.at_level("INFO", "cinelink.plans.publish"):
            counts = publish_linked_films(spark, raw, docs, f"{scratch}/{name}")
        assert caplog.messages[0].endswith(f"linked films {counts['linked_films']}")
        assert counts["linked_films"] == published_tables(spark, f"{scratch}/{name}")["movies_all"].count()
        assert (counts["linked_films"] > 0) == (name == "some")


def test_user_sql_over_published_views(spark, scratch, data_dir):
    publish_from_tables(spark, f"{data_dir}/sf0.001", f"{scratch}/pub")
    sql = "SELECT count(*) AS n, count(DISTINCT year) AS years FROM movies_all WHERE ratio > 0"
    got = run_published_sql(spark, published_tables(spark, f"{scratch}/pub"), sql).first()
    linked = spark.read.parquet(f"{scratch}/pub/movies_all")
    assert got.n == linked.where("ratio > 0").count()
    assert got.years == linked.where("ratio > 0").select("year").distinct().count()
    assert run_published_sql(spark, published_tables(spark, f"{scratch}/pub"), "SELECT * FROM movies").count() == spark.read.parquet(
        f"{scratch}/pub/movies"
    ).count()


def test_command_line_publish_from_csv_and_xml(spark, scratch, data_dir, capsys):
    import json

    from cinelink import cli

    tables = f"{data_dir}/sf0.001"
    csv, xml = f"{scratch}/in/catalogue.csv", f"{scratch}/in/docs.xml"
    (
        spark.read.parquet(f"{tables}/film_catalogue.parquet")
        .coalesce(1)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(csv)
    )
    spark.read.parquet(f"{tables}/wiki_docs.parquet").coalesce(1).write.format("xml").option("rootTag", "docs").option(
        "rowTag", "doc"
    ).save(xml)
    cli.main(["publish", "--catalogue", csv, "--abstracts", xml, "--target", f"{scratch}/pub"])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    published = published_tables(spark, f"{scratch}/pub")
    assert rows(published["movies_all"]) == rows(reports.all_films_by_ratio(spark, tables))
    assert rows(published["top_genres"]) == rows(reports.genres_report(spark, tables))
    assert counts["linked_films"] == published["movies_all"].count()
