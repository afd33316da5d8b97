"""Column expressions against brute-force Python versions, including odd inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.functions.columns import (
    epoch_seconds, event_time_seconds, strict_decimal, strict_int, trimmed_int, truncate_toward_zero,
    truncate_utf8,
)


def cut_bytes(s, width):
    """Longest prefix of whole characters whose UTF-8 encoding fits ``width`` bytes."""
    if s is None:
        return None
    out, size = [], 0
    for ch in s:
        n = len(ch.encode("utf-8"))
        if size + n > width:
            break
        out.append(ch)
        size += n
    return "".join(out)


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), text), min_size=30, max_size=60), st.integers(min_value=0, max_value=20))
def test_truncate_utf8_matches_brute_force(spark, values, width):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(truncate_utf8("s", width)).collect()]
    assert got == [cut_bytes(v, width) for v in values]


def test_truncate_utf8_fixed_cases(spark):
    values = ["abcdé", "ロナヨナ", "ab", None, "", "é" * 200, "x" * 300, "😀😀"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for width in (1, 2, 3, 4, 5, 256):
        got = [r[0] for r in df.select(truncate_utf8("s", width)).collect()]
        assert got == [cut_bytes(v, width) for v in values]


def test_integer_parsing(spark):
    values = ["15", " 15", "15 ", "", "15.0", "+5", "-7", "2147483648", "1_000", None, " 3 ", "abc"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    trimmed = [r[0] for r in df.select(trimmed_int("s")).collect()]
    assert trimmed == [15, 15, 15, None, None, 5, -7, 2147483648, None, None, 3, None]
    strict = [r[0] for r in df.select(strict_int("s")).collect()]
    assert strict == [15, 15, 15, None, None, 5, -7, None, None, None, 3, None]


def test_decimal_parsing_rounds_half_up(spark):
    values = ["1.234565", "12", " 3.5 ", "", "abc", "1e3", ".5", "-2.000005"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [None if r[0] is None else str(r[0]) for r in df.select(strict_decimal("s")).collect()]
    assert got == ["1.23457", "12.00000", "3.50000", None, None, None, "0.50000", "-2.00001"]


def test_truncation_toward_zero(spark):
    df = spark.createDataFrame([(200.75,), (-200.75,), (None,), (0.5,)], "x double")
    got = [None if r[0] is None else int(r[0]) for r in df.select(truncate_toward_zero("x")).collect()]
    assert got == [200, -200, None, 0]


def test_epoch_seconds_floor(spark):
    df = spark.createDataFrame([(1541289600750,), (1541289600000,), (-1,)], "ts long")
    assert [r[0] for r in df.select(epoch_seconds("ts")).collect()] == [1541289600, 1541289600, -1]
    row = df.select(F.date_format(event_time_seconds("ts"), "yyyy-MM-dd HH:mm:ss.SSS")).first()
    assert row[0] == "2018-11-04 00:00:00.000"
