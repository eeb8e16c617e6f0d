"""Readers and writers: CSV, XML, Parquet folders and JDBC settings."""

from cinelink.sources.abstracts import ABSTRACT_SCHEMA, read_abstracts_xml
from cinelink.sources.catalogue import read_catalogue_csv
from cinelink.sources.jdbc import jdbc_connection
from tests.helpers import rows


def test_csv_with_doubled_quotes_and_commas(spark, scratch):
    path = f"{scratch}/films.csv"
    header = "title,overview,budget"
    # Made-up records: a doubled quote inside a quoted value, a comma, an empty field.
    lines = [header, '"Say ""Hi""","A, B",100', '"Plain",,0']
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = read_catalogue_csv(spark, path, schema=None).collect()
    assert [tuple(r) for r in got] == [('Say "Hi"', "A, B", "100"), ("Plain", None, "0")]


def test_csv_keeps_quoted_empty_text_apart_from_null(spark, scratch):
    path = f"{scratch}/empty.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a,b,c\n"",,"x"\n')
    assert [tuple(r) for r in read_catalogue_csv(spark, path).collect()] == [("", None, "x")]
    assert [tuple(r) for r in read_catalogue_csv(spark, path, empty_as_null=True).collect()] == [(None, None, "x")]


def test_csv_line_break_splits_a_record_unless_multiline(spark, scratch):
    path = f"{scratch}/broken.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('title,overview\n"A","first\nsecond"\n"B","x"\n')
    assert read_catalogue_csv(spark, path, schema=None).count() == 3
    assert read_catalogue_csv(spark, path, schema=None, multi_line=True).count() == 2


def test_catalogue_csv_round_trip(spark, scratch, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/film_catalogue.parquet")
    out = f"{scratch}/cat.csv"
    df.coalesce(1).write.option("header", True).option("quote", '"').option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(out)
    back = read_catalogue_csv(spark, out)
    assert back.columns == df.columns
    assert rows(back) == rows(df)


def _blank_as_null(row):
    return tuple(None if v == "" else v for v in row)


XML = """<?xml version="1.0" encoding="UTF-8"?>
<feed>
<doc>
<title>Wikipedia: Tide &amp; Time (2004 film)</title>
<url>https://en.example.org/wiki/Tide_%26_Time_(2004_film)</url>
<abstract>A film &lt;drama&gt;.</abstract>
<links>
<sublink linktype="nav"><anchor>Cast</anchor><link>https://en.example.org/wiki/Tide#Cast</link></sublink>
<sublink linktype="nav"><anchor>Plot</anchor><link>https://en.example.org/wiki/Tide#Plot</link></sublink>
</links>
</doc>
<doc>
<title>Wikipedia: Echoes</title>
<url>https://en.example.org/wiki/Echoes</url>
</doc>
</feed>
"""


def test_xml_reader_with_schema_and_split_records(spark, scratch):
    path = f"{scratch}/dump.xml"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(XML)
    native = read_abstracts_xml(spark, path)
    assert native.schema == ABSTRACT_SCHEMA
    got = native.collect()
    assert got[0].title == "Wikipedia: Tide & Time (2004 film)"
    assert got[0].abstract == "A film <drama>."
    assert [(s._linktype, s.anchor) for s in got[0].links.sublink] == [("nav", "Cast"), ("nav", "Plot")]
    assert got[1].abstract is None and got[1].links is None
    split = read_abstracts_xml(spark, path, split_records=True)
    assert rows(split) == rows(native)


def test_jdbc_connection_from_environment():
    # Made-up credentials and host for the test.
    conn = jdbc_connection(env={"POSTGRES_USER": "u", "POSTGRES_PASSWORD": "p", "POSTGRES_HOST": "db"})
    assert conn.url == "jdbc:postgresql://db:5432/"
    assert conn.properties == {"driver": "org.postgresql.Driver", "user": "u", "password": "p"}


def test_abstracts_xml_round_trip_keeps_values(spark, scratch, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/wiki_docs.parquet")
    out = f"{scratch}/docs.xml"
    df.coalesce(1).write.format("xml").option("rootTag", "docs").option("rowTag", "doc").save(out)
    for split in (False, True):
        back = read_abstracts_xml(spark, out, split_records=split)
        assert sorted(map(_doc, back.collect()), key=repr) == sorted(map(_doc, df.collect()), key=repr)


def _doc(row):
    sub = None if row.links is None or not row.links.sublink else tuple(tuple(x) for x in row.links.sublink)
    return tuple(None if v == "" else v for v in (row.title, row.url, row.abstract)) + (sub,)


def test_command_line_runs_a_job(spark, scratch, data_dir):
    from cinelink import cli

    out = f"{scratch}/genres"
    cli.main(["run", "genres_report", "--tables", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).columns == ["genre", "sum_budget", "sum_revenue", "ratio"]
    args = cli.parse_args(["publish", "--catalogue", "c.csv", "--abstracts", "a.xml", "--target", "t"])
    assert (args.catalogue, args.abstracts, args.target, args.jdbc) == ("c.csv", "a.xml", "t", False)


def test_jdbc_array_encoding_round_trip(spark):
    from pyspark.sql import functions as F

    from cinelink.sources.jdbc import _arrays_to_json

    df = spark.createDataFrame(
        [("A", ["x", None, "x"], 1.0), ("B", [], 2.0), ("C", None, 3.0)], "title string, genres array<string>, budget double"
    )
    encoded = _arrays_to_json(df)
    assert dict(encoded.dtypes)["genres"] == "string"
    decoded = encoded.withColumn("genres", F.from_json("genres", "array<string>"))
    assert rows(decoded) == rows(df)
