"""Column expressions: time keys, calendar parts, numeric parsing, width cuts and keys.

All are built from ``pyspark.sql.functions`` so they stay in the JVM and inside
whole-stage code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = [
    "col_of", "event_time_millis", "event_time_seconds", "epoch_seconds", "epoch_nanos",
    "calendar_parts", "weekday_number", "hash_key", "unique_id", "trimmed_int", "strict_int",
    "strict_decimal", "truncate_toward_zero", "truncate_utf8", "round_half_up", "cast_numeric",
    "coerce_decimals", "truncate_strings", "is_play",
]

WEEKDAY_CONVENTIONS = ("sunday1", "sunday0", "monday0")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_play(page: str | Column = "page") -> Column:
    """A song play: page exactly 'NextSong' (case-sensitive, untrimmed)."""
    return col_of(page) == F.lit("NextSong")


def event_time_millis(ts: str | Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(col_of(ts))


def epoch_seconds(ts: str | Column) -> Column:
    """Epoch milliseconds to whole epoch seconds, rounded down, as a long."""
    t = col_of(ts)
    return ((t - F.pmod(t, F.lit(1000))) / F.lit(1000)).cast("bigint")


def event_time_seconds(ts: str | Column) -> Column:
    """Epoch milliseconds to a timestamp of whole seconds (the fraction is dropped)."""
    return F.timestamp_seconds(epoch_seconds(ts))


def epoch_nanos(ts: str | Column) -> Column:
    """Epoch milliseconds to a long key in epoch nanoseconds."""
    return col_of(ts).cast("bigint") * F.lit(1_000_000)


def weekday_number(t: str | Column, convention: str) -> Column:
    """Day of week in one of three numberings: Sunday = 1..Saturday = 7 ('sunday1'),
    Sunday = 0..Saturday = 6 ('sunday0') or Monday = 0..Sunday = 6 ('monday0')."""
    t = col_of(t)
    if convention == "sunday1":
        return F.dayofweek(t)
    if convention == "sunday0":
        return F.dayofweek(t) - 1
    if convention == "monday0":
        return F.weekday(t)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def calendar_parts(t: str | Column, convention: str) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday of a timestamp."""
    t = col_of(t)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_number(t, convention).alias("weekday"),
    ]


def hash_key(session: str | Column, t: str | Column) -> Column:
    """Lower-case hex MD5 of the session id text followed by the time as 'yyyy-MM-dd HH:mm:ss'.

    NULL when the session is NULL. The key repeats for one session and second, by design."""
    return F.md5(F.concat(col_of(session).cast("string"), F.date_format(col_of(t), "yyyy-MM-dd HH:mm:ss")))


def unique_id() -> Column:
    """A unique, non-consecutive 64-bit row id that needs no shuffle."""
    return F.monotonically_increasing_id()


_INT_TEXT = r"^[+-]?[0-9]+$"
_CSV_INT_TEXT = r"^ *[+-]?[0-9]+ *$"
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$"


def trimmed_int(c: str | Column, type_: str = "bigint") -> Column:
    """Text that is an integer once surrounding spaces are trimmed, as a number; else NULL.

    ``' 15'`` and ``'15'`` both give 15; ``''`` and ``'15.0'`` give NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast(type_))


def strict_int(c: str | Column) -> Column:
    """CSV integer field: optional surrounding spaces and sign, then digits, within 32 bits."""
    c = col_of(c)
    return F.when(c.rlike(_CSV_INT_TEXT), F.trim(c).try_cast("int"))


def strict_decimal(c: str | Column, type_: str = "decimal(18,5)") -> Column:
    """CSV decimal field: a plain decimal number, rounded half up to the type's scale."""
    c = col_of(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast(type_))


def truncate_toward_zero(c: str | Column, type_: str = "decimal(18,0)") -> Column:
    """Number narrowed to a scale-0 decimal by cutting the fraction (200.75 gives 200)."""
    c = col_of(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast(type_)


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round to a fixed number of places, halves away from zero."""
    return F.round(col_of(c), digits)


def truncate_utf8(c: str | Column, width: int) -> Column:
    """Cut text to the longest prefix of whole characters that fits ``width`` UTF-8 bytes.

    A byte prefix of valid UTF-8 ends at most three bytes into a partial character, so
    the answer is the longest of the prefixes of ``width`` .. ``width - 3`` bytes that is
    itself valid UTF-8. Text that fits, empty strings and NULL are unchanged."""
    c = col_of(c)
    raw = F.encode(c, "UTF-8")
    candidates = []
    for k in range(4):
        if width - k < 0:
            break
        prefix = F.substring(raw, 1, width - k).cast("string")
        candidates.append(F.when(F.is_valid_utf8(prefix), prefix))
    return F.when(F.octet_length(c) <= width, c).otherwise(F.coalesce(*candidates))


def cast_numeric(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Cast columns to the given types; text that does not convert becomes NULL."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in spec.items()})


def coerce_decimals(df: DataFrame, spec: dict[str, str], mode: str = "truncate") -> DataFrame:
    """Narrow numbers to declared decimal types.

    ``mode='truncate'`` cuts toward zero, as a bulk file load does; ``mode='round'``
    rounds half up, as a typed insert does."""
    if mode not in ("truncate", "round"):
        raise ValueError("mode must be 'truncate' or 'round'")
    out = {}
    for name, t in spec.items():
        if mode == "truncate":
            scale = int(t.rstrip(")").split(",")[1]) if "," in t else 0
            factor = F.lit(10 ** scale)
            c = F.col(name).cast("double") * factor
            out[name] = (F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)) / factor).cast(t)
        else:
            out[name] = F.col(name).cast(t)
    return df.withColumns(out)


def truncate_strings(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Cut every listed text column to its byte width instead of failing the load."""
    return df.withColumns({name: truncate_utf8(name, w) for name, w in widths.items() if name in df.columns})


