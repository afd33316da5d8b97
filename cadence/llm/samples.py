"""Bounded training samples and trained arrays as Spark rows."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    rows: DataFrame, key_col: str, most_rows: int, size: Column | None = None, most_size: int = 0
) -> DataFrame:
    """At most about ``most_rows`` rows of ``rows``, chosen by a hash of their key, and with
    ``size`` given, rows of about ``most_size`` together at most.

    A table within these bounds is taken whole, and one of any greater size in part.
    """
    sums = rows.agg(F.count(F.lit(1)), F.sum(F.lit(0) if size is None else size)).first()
    share = min(most_rows / max(sums[0], 1), most_size / max(sums[1] or 0, 1) if size is not None else 1.0)
    return rows if share >= 1 else chosen_share(rows, key_col, share)


def chosen_share(rows: DataFrame, key_col: str, share: float) -> DataFrame:
    """About ``share`` (0 to 1) of the rows, however small: those whose key hashes lowest."""
    steps = 1 << 62
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key_col), F.lit(steps)) < F.lit(int(steps * share)))


def hand_back_memory() -> None:
    """Return freed memory to the system. Spark keeps a worker for later tasks, and several at a
    time, so what each once needed would otherwise add up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library has it
    if trim:
        trim(0)


def fit_on_one_task(sample: DataFrame, fit: Callable[[pa.Table], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Run ``fit`` on the whole of a bounded sample in one executor task; its arrays come back.

    Rows reach ``fit`` in order of all their columns, so a rerun learns the same.
    """

    names = sample.columns

    def nothing() -> pa.Table:
        return pa.table({c: pa.array([], pa.string()) for c in names})

    def run(batches):
        batches = list(batches)
        table = pa.Table.from_batches(batches) if batches else nothing()
        del batches
        table = table.sort_by([(c, "ascending") for c in names])
        arrays = fit(table)
        del table
        hand_back_memory()
        for name, array in arrays.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([str(array.dtype)]), pa.array([list(array.shape)], pa.list_(pa.int64())), pa.array([array.tobytes()], pa.binary())],
                ["name", "kind", "shape", "data"])

    rows = sample.repartition(1).mapInArrow(run, "name string, kind string, shape array<long>, data binary").collect()
    if not rows:  # Spark starts no task for a table known to be empty
        return fit(nothing())
    return {r["name"]: np.frombuffer(r["data"], r["kind"]).reshape(r["shape"]) for r in rows}
