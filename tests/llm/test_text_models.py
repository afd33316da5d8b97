"""Tokens, toxicity and language on small made-up texts."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from cadence.llm import bpe, queries
from cadence.llm.language import LanguageModel
from cadence.llm.toxicity import ToxicityModel

ODD_TEXTS = ["", " ", "  a", "a  b\n\n c ", "don't I'll 123 45six", "é漢字😀 \u00a0x\u3000y", "a" * 5000, "ab" * 3000, "<|endoftext|>", "\x00\x1c z"]


def test_tokens_equal_the_reference_encoder_and_decode_back(spark):
    vocabulary = bpe.Vocabulary(spark)
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "the", "ing", "'s", "12", "é", "漢", ".", "--", "x", "\t", "\u2003"]
    texts = ODD_TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randrange(20))) for _ in range(300)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
    coded = frame.withColumn("ids", vocabulary.encode(F.col("text"))).withColumn("back", vocabulary.decode(F.col("ids")))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in coded.collect():
        assert r["ids"] == reference.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]).decode() == (r["text"] or "")


def test_toxicity_learns_from_document_labels_and_finds_the_sentence(spark):
    # Words and labels are made up for the test.
    rng = random.Random(6)

    def document(toxic):
        lines = [" ".join(f"w{rng.randrange(200)}" for _ in range(8)) for _ in range(5)]
        if toxic:
            lines[rng.randrange(5)] += rng.choice([" vile", " rotten", " grubby"])
        return ". ".join(lines)

    labels = [int(rng.random() < 0.3) for _ in range(600)]
    frame = spark.createDataFrame([(i, document(y), y) for i, y in enumerate(labels)], "i int, text string, y int")
    model = ToxicityModel.fit(frame, "i", "text", "y")
    fresh = [document(i % 2) for i in range(100)] + [None, "", "..."]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(fresh)], "i int, text string").select(
        "i", "text", model.score(F.col("text")).alias("s")).collect()
    long = spark.createDataFrame([("w1 w2 w3. " * 300_000,)], "t string").select(model.score(F.col("t"))["score"]).first()[0]
    assert long == 0
    right = sum((r["s"]["score"] >= 0.5) == bool(r["i"] % 2) for r in rows if r["i"] < 100)
    assert right >= 97
    for r in rows:
        if r["i"] >= 100:
            assert r["s"]["score"] == 0 and r["s"]["sentences"] == []
        for s in r["s"]["sentences"]:
            assert any(w in r["text"].encode()[s["start"] : s["stop"]].decode() for w in ("vile", "rotten", "grubby"))


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.6)])
def test_toxicity_on_held_out_documents(spark, data_root, scale, least):
    root = os.path.join(data_root, scale)
    truth = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, root).where("held_out").join(truth, "doc_id")
    toxic, found, others, flagged = rows.agg(
        *[F.count_if(F.expr(c)) for c in ("toxic = 1", "toxic = 1 and predicted = 1", "toxic = 0", "toxic = 0 and predicted = 1")]).first()
    assert found >= least * toxic and flagged <= 0.01 * others


def test_toxicity_without_labels_scores_low(spark):
    empty = spark.createDataFrame([], "i int, text string, y int")
    model = ToxicityModel.fit(empty, "i", "text", "y")
    assert spark.createDataFrame([("some text",)], "t string").select(model.score(F.col("t"))["score"]).first()[0] < 0.1


def test_languages_by_letters(spark):
    known = [("en", "the thing with other words that they think and then this"), ("de", "und nicht schön über auch die straße für zwei"),
             ("ru", "это просто слова на другом языке и буквы")]
    frame = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(known * 5)] + [(99, None, "x"), (98, "en", None)],
                                  "i int, lang string, text string")
    model = LanguageModel.fit(frame, "i", "text", "lang")
    asked = ["this and that thing", "für die straße", "слова и буквы", None, "", "123 ... !"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, t string").select("i", model.predict(F.col("t")).alias("p")).orderBy("i").collect()
    assert [r["p"]["lang"] for r in rows] == ["en", "de", "ru", "und", "und", "und"]
    assert all(0 <= r["p"]["score"] <= 1 for r in rows) and rows[3]["p"]["score"] == 0
    nothing = LanguageModel.fit(frame.limit(0), "i", "text", "lang")
    assert spark.createDataFrame([("word",)], "t string").select(nothing.predict(F.col("t"))["lang"]).first()[0] == "und"


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_language_on_held_out_documents(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = queries.languages(spark, root).where("held_out").join(truth, "doc_id").where("lang is not null")
    right, total = rows.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * total


def test_a_profile_does_not_depend_on_its_neighbours():
    import pyarrow as pa

    from cadence.llm.language import Letters

    texts = ["a", "", "der Hund", "a", "12", "un chat noir"] * 200 + ["a"]
    vectors, has = Letters.get().profiles(pa.array(texts))
    for text in set(texts):
        alone, known = Letters.get().profiles(pa.array([text]))
        same = [i for i, t in enumerate(texts) if t == text]
        assert (vectors[same] == alone).all() and (has[same] == known).all() and known[0] == alone.any()


def test_a_share_of_a_huge_table_is_not_nothing(spark):
    from cadence.llm.samples import chosen_share

    keys = spark.range(400_000)
    assert 150 < chosen_share(keys, "id", 0.0005).count() < 250
    plan = chosen_share(keys, "id", 20_000 / 50_000_000_000)._jdf.queryExecution().toString()
    assert "< 1844674407370" in plan
