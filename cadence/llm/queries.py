"""The operators applied to whole tables under a folder.

Each function takes a session and the folder that holds the tables as Parquet datasets
(``documents.parquet`` and so on) and returns one row per input row or per answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import bpe, filter_audit, jaccard_join, language, licenses, line_quality, mixing, neighbours, sharding, text_search, toxicity, url_filter
from cadence.session import configure, new_run_dir


# What a Python worker gets at once. Texts have no common length, so a batch of Spark's usual
# 10,000 rows could hold any number of bytes, and so could what is made of it.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    for key, value in BATCHES.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 5-word shingles overlap by 80% or more of their union."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighted 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies")


URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the address rules or the link graph block."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents, shuffled, as 8 shards and describe each written row."""
    docs = _table(spark, root, "documents")
    sharded = sharding.shuffle_into_shards(docs, 8)
    path = new_run_dir(spark, "shards")
    sharding.write_shards(sharded, path)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(sharded.schema).parquet(path).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    scanned = licenses.scan_licenses(_table(spark, root, "documents")).select("doc_id", "licenses.*")
    starts = F.expr("transform(phrases, p -> p.start)")
    base, own = F.expr("transform(phrases, p -> p.label)"), F.expr("transform(notices, d -> d.label)")
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.coalesce(F.expr("array_max(transform(notices, d -> d.priority)) / 4.0D"), F.lit(0.0)).alias("score"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and digest both."""
    vocabulary = bpe.Vocabulary(spark)
    coded = _table(spark, root, "documents").select("doc_id", vocabulary.encode(F.col("text")).alias("ids"))
    back = coded.withColumn("bytes", vocabulary.decode(F.col("ids")))
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _labelled(spark: SparkSession, root: str, label: str) -> DataFrame:
    """Labelled documents outside the fold held out for measuring, with the ``bytes`` of their
    texts, so that adding these up does not move the texts themselves."""
    docs = _table(spark, root, "documents").select("doc_id", "text", F.octet_length("text").alias("bytes"))
    wanted = _table(spark, root, "labels").where(_fold(5) != 0).where(F.col(label).isNotNull()).select("doc_id", label)
    return docs.join(wanted, "doc_id")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside the fold held out for measuring."""
    return toxicity.ToxicityModel.fit(_labelled(spark, root, "toxic"), "doc_id", "text", "toxic", size_col="bytes")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, and which of its sentences are."""
    model = toxicity_model(spark, root)
    scored = _table(spark, root, "documents").select("doc_id", model.score(F.col("text")).alias("found"))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is good text, and which of its lines are not.

    Learned from the labelled documents outside the fold held out for measuring."""
    model = line_quality.LineQualityModel.fit(_labelled(spark, root, "quality"), "doc_id", "text", "quality", size_col="bytes")
    scored = _table(spark, root, "documents").select("doc_id", model.score(F.col("text")).alias("found"))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "found.score",
        (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.bad_lines")


def language_model(spark: SparkSession, root: str) -> language.LanguageModel:
    """Learned from the documents outside the fold held out for measuring."""
    docs = _table(spark, root, "documents").where(_fold(3) != 1)
    return language.LanguageModel.fit(docs, "doc_id", "text", "lang")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document by its letters."""
    model = language_model(spark, root)
    judged = _table(spark, root, "documents").select("doc_id", model.predict(F.col("text")).alias("found"))
    return judged.select("doc_id", (_fold(3) == 1).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return neighbours.nearest(_table(spark, root, "embeddings"), "vec_id", "embedding", "vec_id % 20 = 0")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match the words of every hundredth one best."""
    return text_search.search_similar(_table(spark, root, "documents"), "doc_id", "text", "doc_id % 100 = 0")


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they could run in."""
    marks = _table(spark, root, "labels").select(
        "doc_id", (F.col("quality") == 1).cast("int").alias("good"), (F.col("toxic") == 1).cast("int").alias("toxic"))
    counts = filter_audit.count_failures(_table(spark, root, "documents"), "doc_id", "text", "source", marks)
    return filter_audit.audit_orders(counts, "ABCDE")
