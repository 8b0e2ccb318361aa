"""Helpers shared by the text operators: batches of bounded size, rolling hashes.

Arrow batches arrive with a fixed number of rows, so a few long documents can make
a batch of a gigabyte. ``slices`` cuts batches by bytes, which bounds the memory of
every operator by its longest single document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tidemark.session import work_dir

SLICE_BYTES = 1 << 20
"""Text bytes handled at once; a single longer document makes a slice of its own."""


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes in ``column``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    df: DataFrame,
    fields: list[StructField],
    prepare: Callable[[], Callable[[list[str | None]], list]],
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from one text column, row by row.

    ``prepare`` runs once per task and returns the function that turns a list of
    texts into one list per new field. Other columns pass through (``keep`` narrows
    them); a column with the name of a new field is replaced by it.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    schema = StructType([df.schema[c] for c in kept] + fields)

    def run(batches):
        arrow, work = to_arrow_schema(StructType(fields)), prepare()
        for part in slices(batches, text_col):
            columns = work(part.column(text_col).to_pylist())
            arrays = [part.column(c) for c in kept]
            arrays += [pa.array(v, type=arrow.field(f.name).type) for f, v in zip(fields, columns, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *arrow.names])

    return df.select(*{text_col: 0, **dict.fromkeys(kept, 0)}).mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: later steps survive lost executors without repeating earlier
    ones, and several readers see the same rows. The tables stay until the folder is
    cleaned, as results may still be read from them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, picked by a hash of the id: the same ones each time."""
    total, cells = df.count(), 1 << 30
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(cells)) < int(cells * rows / total))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts laid end to end, and the bounds of each (nulls are empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """64-bit hashes of any byte ranges of a buffer, from one pass over it."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=self._sums[1:])
        powers[1:] = np.uint64(pow(int(_BASE), -1, 1 << 64))
        self._inverse = np.multiply.accumulate(powers)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of the ``width`` bytes from every position that has so many left."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._inverse[: len(self._inverse) - width])
