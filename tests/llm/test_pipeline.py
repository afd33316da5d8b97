"""The corpus pipeline's stages on small made-up documents."""

import corpus_pipeline


KIND = "doc_id long, text string, lang string, source string, row int, doc string, mix string, target int"


def _text(start: int, words: int = 60) -> str:
    return " ".join(f"w{start}x{i}" for i in range(words))


def _rows(spark, *pairs):
    return spark.createDataFrame([(i, t, "en", "web", 1, "d", "m", 2) for i, t in pairs], KIND)


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    near = _text(1) + " end"
    docs = _rows(spark, (5, _text(1)), (5, _text(2)), (3, near), (7, _text(2)), (7, _text(3)), (None, _text(3)),
                 (None, _text(4)), (8, _text(5)), (8, _text(5)), (9, None), (10, ""), (11, ""))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(3, near), (5, _text(2)), (7, _text(3)), (None, _text(4)), (8, _text(5)), (9, None), (10, ""), (11, "")], key=str)
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_the_mix_keeps_columns_of_any_name(spark):
    docs = _rows(spark, *[(i, _text(i, 5)) for i in range(50)], (None, None))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    # One source alone: its target is all it has, so each text with words comes once.
    assert sorted(r["doc_id"] for r in mixed.where("doc_id is not null").collect()) == list(range(50))
    assert {(r["mix"], r["target"]) for r in mixed.collect()} == {("m", 2)}
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0
