"""Line quality: exact marginals, made-up texts of clean and junk lines, and held-out accuracy."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from cadence.llm import queries
from cadence.llm.line_quality import LineQualityModel, marginals

PROSE = "The committee met on Tuesday and agreed to mend the old bridge before winter."
JUNK = "BUY!! NOW!! $$$ CHEAP!! CHEAP!! CHEAP!! ### CLICK!! %%% HERE!!"


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(7)
    bounds = np.array([0, 3, 3, 4, 9, 11])
    rise, follow = rng.normal(size=11) * 3, rng.normal(size=(2, 2))
    good, pairs = marginals(rise, follow, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        labels = np.array(list(itertools.product((0, 1), repeat=b - a)), int)
        weight = np.exp((labels * rise[a:b]).sum(axis=1) + follow[labels[:, :-1], labels[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        np.testing.assert_allclose(good[a:b], weight @ labels, atol=1e-12)
        for k in range(a + 1, b):
            both = [[weight[(labels[:, k - a - 1] == x) & (labels[:, k - a] == y)].sum() for y in (0, 1)] for x in (0, 1)]
            np.testing.assert_allclose(pairs[:, :, k], both, atol=1e-12)


def _model(spark, **options):
    rows = [(i, "\n".join([PROSE if i % 2 else JUNK] * (1 + i % 4)), i % 2) for i in range(80)]
    return LineQualityModel.fit(spark.createDataFrame(rows, "id int, text string, label int"), "id", "text", "label", **options)


def test_lines_and_odd_rows(spark):
    texts = [PROSE, JUNK, None, "", " \n\t\n", "\n".join([PROSE, JUNK, JUNK, PROSE, PROSE]), "\n".join([PROSE] * 30_000), "é", PROSE]
    frame = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "i int, text string, score double").repartition(1)
    model = _model(spark)
    got = {r["i"]: r["found"] for r in frame.select("i", "score", model.score(F.col("text")).alias("found")).collect()}
    assert got[0]["score"] > 0.9 and got[1]["score"] < 0.1 and got[6]["score"] > 0.9
    assert abs(got[8]["score"] - got[0]["score"]) < 1e-9  # whatever stands around it
    for i in (2, 3, 4):
        assert (got[i]["score"], got[i]["bad_lines"]) == (0.0, [])
    assert 0 <= got[7]["score"] <= 1
    bad = [texts[5].encode()[r["start"] : r["stop"]].decode().strip() for r in got[5]["bad_lines"]]
    assert bad == [JUNK, JUNK] and 0.3 < got[5]["score"] < 0.9
    assert frame.limit(0).select(model.score(F.col("text"))).collect() == []


def test_without_training_rows_nothing_is_certain(spark):
    none = spark.createDataFrame([(1, None, 1), (2, "x", None)], "id int, text string, label int")
    model = LineQualityModel.fit(none, "id", "text", "label")
    assert none.select(model.score(F.col("text"))["score"]).collect()[1][0] == 0.5


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").where("quality is not null")
    right, n = judged.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right / n > 0.95
