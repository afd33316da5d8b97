import glob
import os

from pyspark.sql import functions as F

from cadence.operators import sinks

SCHEMA = "title string, year bigint, artist_id string, length double"
# Made-up values that need care in the name of a folder.
IDS = ["007", "a/b=c %", "é {x}", "", None, "[^]'\"", "AR1"]


def test_many_small_folders_are_written_whole_and_without_side_files(spark, scratch):
    rows = [(f"t{i}", None if i % 9 == 0 else i % 3, IDS[i % 7], None if i % 5 == 0 else i / 3) for i in range(200)]
    path = f"{scratch}/songs"
    for part in (rows[:50], rows):  # the second write replaces the first
        sinks.write_partitioned(spark.createDataFrame(part, SCHEMA), path, ["year", "artist_id"], spread="hash")
    stored = {tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("title", "year", "artist_id", "length").collect()}
    assert stored == {(t, y, a or None, n) for t, y, a, n in rows}
    spark.createDataFrame(rows, SCHEMA).write.partitionBy("year", "artist_id").parquet(f"{scratch}/plain")
    folders = [{os.path.relpath(f, top) for f in glob.glob(f"{top}/*/*")} for top in (path, f"{scratch}/plain")]
    assert folders[0] == folders[1]
    assert all(name.endswith(".parquet") and name[0] != "." for f in folders[0] for name in os.listdir(f"{path}/{f}"))


def test_a_folder_larger_than_a_batch_is_one_file(spark, scratch):
    rows = spark.range(25_000).select(F.col("id").cast("string").alias("title"), F.lit(1).alias("year"))
    sinks.write_partitioned(rows, f"{scratch}/one", ["year"], spread="hash")
    assert len(os.listdir(f"{scratch}/one/year=1")) == 1
    assert spark.read.parquet(f"{scratch}/one").distinct().count() == 25_000


def test_a_single_row_is_written(spark, scratch):
    sinks.write_partitioned(spark.createDataFrame([("t", 1)], "title string, year int"), f"{scratch}/row", ["year"], spread="hash")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/row").collect()] == [("t", 1)]
