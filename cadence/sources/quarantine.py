"""Raw JSON log files with damaged lines: good lines are staged, bad ones set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.schemas import LOG_JSON
from cadence.session import configure


def scan_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ``*.json`` file under ``root``: ``log_file`` (its path below
    ``root``), ``reason``, ``raw_line`` and the log's fields.

    A good line has its fields and neither a reason nor a raw line. A line that is not exactly
    one JSON object has the reason ``not_json``, one with a field of another type
    ``wrong_type``; both keep the line as read and no fields."""
    configure(spark)
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    above = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri().getRawPath().rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    below = F.substr(path, F.locate(above, path) + F.lit(len(above)))
    lines = (
        spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").option("lineSep", "\n").text(root)
        .select(below.alias("log_file"), "value")
    )
    # One object stands alone only if it does so between brackets and after a key alike; what
    # closes the one early and opens it anew breaks the other.
    anything = T.MapType(T.StringType(), T.StringType())
    alone = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(anything), {"mode": "PERMISSIVE"})
    keyed = F.from_json(F.concat(F.lit('{"line":'), "value", F.lit("}")), T.StructType([T.StructField("line", anything)]))
    is_object = F.coalesce((F.size(alone) == 1) & alone[0].isNotNull() & keyed["line"].isNotNull(), F.lit(False))
    schema = T.StructType([*LOG_JSON.fields, T.StructField("_damaged", T.StringType())])
    read = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"})
    judged = lines.select("log_file", "value", is_object.alias("is_object"), read.alias("r"))
    reason = F.when(~F.col("is_object"), "not_json").when(F.col("r._damaged").isNotNull(), "wrong_type")
    judged = judged.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return judged.select(
        "log_file", "reason", F.when(~good, F.col("value")).alias("raw_line"),
        *[F.when(good, F.col(f"r.{c}")).alias(c) for c in LOG_JSON.fieldNames()])


def load_log_lines(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Read all log files under ``root`` once and store every line: good ones in the staging
    table ``<out>/line=good``, bad ones in the quarantine table ``<out>/line=bad``.

    Returns the rows of both, as read back."""
    lines = scan_log_lines(spark, root)
    kind = F.when(F.col("reason").isNull(), "good").otherwise("bad")
    lines.withColumn("line", kind).write.mode("overwrite").partitionBy("line").parquet(out)
    return spark.read.schema(lines.schema).option("basePath", out).parquet(out).select(lines.columns)
