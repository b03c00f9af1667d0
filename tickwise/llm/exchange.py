"""Shuffling hashes in packed form.

Counting every n-gram of a corpus as one Spark row each costs far more in row
overhead than in data.  Tasks instead sort their items by target partition
and send one row per partition whose binary columns hold the items as NumPy
arrays.  Spark still partitions, shuffles, retries and spills the work; the
partition count is ``spark.sql.shuffle.partitions``, so it is sized with the
input like any other shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder

FLUSH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python in batches of at most 1000 rows and 8 MB.

    Texts are long: the default of 10,000 rows costs both sides of every
    running task hundreds of megabytes.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def parts(spark: SparkSession) -> int:
    """How many partitions a packed shuffle uses."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def part_of(keys: np.ndarray, n: int) -> np.ndarray:
    """Target partition of each 64-bit key, from its high bits."""
    return ((keys >> np.uint64(33)) * np.uint64(n) >> np.uint64(31)).astype(
        np.uint16 if n <= 65536 else np.int64)


class Packer:
    """Collects item columns and emits them as one row per target partition.

    ``names`` are the binary columns; every item has one value in each.
    """

    def __init__(self, n: int, names: list[str]):
        self.n, self.names, self.held, self.size = n, names, [], 0

    def add(self, part: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(part):
            self.held.append((part, *columns))
            self.size += sum(c.nbytes for c in columns)
        if self.size >= FLUSH_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        part, *columns = (np.concatenate(c) for c in zip(*self.held, strict=True))
        self.held, self.size = [], 0
        order = np.argsort(part, kind="stable")
        ids, at = np.unique(part[order], return_index=True)
        ends = np.append(at[1:], len(order))
        columns = [c[order] for c in columns]
        for i, a, b in zip(ids.tolist(), at.tolist(), ends.tolist(), strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int32()), *(pa.array([c[a:b].tobytes()], pa.binary()) for c in columns)],
                ["part", *self.names])


def packed_schema(names: list[str]) -> str:
    return ", ".join(["part int", *(f"{n} binary" for n in names)])


def unpack(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """All items that reached this partition, one array per column."""
    held: dict[str, list] = {n: [] for n in kinds}
    for batch in batches:
        for name, kind in kinds.items():
            column = batch.column(batch.schema.get_field_index(name))
            held[name] += [np.frombuffer(x.as_buffer(), kind) for x in column if x.is_valid]
    return {n: np.concatenate(held[n]) if held[n] else np.zeros(0, k) for n, k in kinds.items()}


def exchange(df: DataFrame, reduce: Callable, schema: str) -> DataFrame:
    """Bring packed rows together by ``part`` and apply ``reduce`` once per partition."""
    return df.repartitionById(parts(df.sparkSession), "part").mapInArrow(reduce, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table in the shared work folder and read back: cuts the lineage, and is
    smaller on disk than a checkpoint."""
    path = run_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
