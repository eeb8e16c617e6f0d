"""Tables replaced in place, and streamed from folders."""

import pytest
from pyspark.sql import functions as F

from cinelink.functions.lists import parse_json_list
from cinelink.plans import reports
from cinelink.sources.folders import replace_table_folder
from cinelink.streaming.jobs import table_stream
from tests.helpers import rows


def test_a_table_can_be_replaced_by_what_reads_it(spark, scratch):
    path = f"{scratch}/t"
    spark.range(5).write.parquet(path)
    replace_table_folder(spark.read.parquet(path).withColumn("id", F.col("id") + 10), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [10, 11, 12, 13, 14]


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(path)
    with pytest.raises(Exception, match="stop here"):
        replace_table_folder(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop here")).cast("long")).otherwise(0).alias("id")), path)
    assert spark.read.parquet(path).count() == 3


def test_ranked_table_is_replaced(spark, data_dir, scratch):
    first = rows(reports.write_all_films(spark, f"{data_dir}/sf0.001", scratch))
    assert first == rows(reports.write_all_films(spark, f"{data_dir}/sf0.001", scratch))
    assert first == rows(reports.linked_without_genres(spark, f"{data_dir}/sf0.001"))


def test_a_table_of_several_files_is_streamed(spark, scratch):
    spark.range(20).repartition(3).write.parquet(f"{scratch}/t.parquet")
    query = table_stream(spark, scratch, "t").writeStream.format("memory").queryName("streamed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("streamed").count() == 20


def test_text_after_a_list_gives_null(spark):
    texts = ["[{'id': 1, 'name': 'a'}] junk", "[{'id': 1, 'name': 'a'}]", "{'id': 2, 'name': 'b'}", "{'id': 2} x", "None", "[]", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [None if r.v is None else [tuple(x) for x in r.v] for r in df.select(parse_json_list("t").alias("v")).collect()]
    assert got == [None, [(1, "a")], [(2, "b")], None, None, [], None]
