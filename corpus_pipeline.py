"""Turn raw documents into a tokenised training mix, stage by stage.

Each stage takes a session, the documents its predecessor kept and the folder of tables, and
returns a DataFrame. ``run`` writes every stage's result as Parquet and reads it back for
the next one. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import bpe, jaccard_join, mixing, queries
from cadence.llm.language import UNKNOWN
from cadence.llm.shared_tables import stored

# A text this far from every language's profile is not prose in any of them.
LEAST_LANGUAGE_SCORE = 0.05


def _columns(docs: DataFrame) -> list:
    return [docs[c] for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    model = queries.toxicity_model(spark, sf_dir)
    return docs.where(model.score(docs["text"])["score"] < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents are in."""
    model = queries.language_model(spark, sf_dir)
    judged = docs.select(*_columns(docs), model.predict(docs["text"]).alias("_found"))
    kept = judged.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Groups are formed of rows, not of ids. So rows that repeat an id, or have none, are judged
    by their own text, and of equal rows one stays. Texts without words are never duplicates.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*_columns(docs)).alias("doc")), "numbered")
    groups = jaccard_join.near_duplicates(numbered.select("row", "doc.text"), "row")
    ids = numbered.select("row", F.col("doc.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    chosen = groups.join(ids, "row").groupBy("component_id").agg(first.alias("row")).select("row")
    return numbered.join(chosen, "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; some not at all."""
    rows = docs.select("doc_id", "text", "source", F.struct(*_columns(docs)).alias("doc"))
    copies = mixing.mix_sources(rows).where("mix.copies > 0").select("doc", F.explode(F.expr("sequence(1, mix.copies)")))
    return copies.select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with what they decode to as a check."""
    vocabulary = bpe.Vocabulary(spark)
    coded = docs.select("doc_id", "lang", "source", "text", vocabulary.encode(docs["text"]).alias("ids"))
    same = vocabulary.decode(F.col("ids")) == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
