"""Runs a Python function over a text column in slices of bounded size.

Spark deals the rows out and bounds each Arrow batch; a batch is cut again here,
so a worker holds the word lists of a few megabytes of text at a time, however
long single documents are. Nulls count as empty text.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
WORDS_ONLY = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER
)


def text_slices(batches: Iterable[pa.RecordBatch], text: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8; a slice has one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start), [x or b"" for x in column.slice(start, stop - start).to_pylist()]
            start = stop


def map_texts(docs: DataFrame, text: str, fields: str | StructType, start: Callable[[], Callable[[list[bytes]], list]],
              keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) followed by ``fields``.

    ``start`` runs once in each task and returns the function that turns a list
    of texts into one list or Arrow array per field. Names of ``fields`` must
    not occur in ``keep``.
    """
    keep = docs.columns if keep is None else keep
    added = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    schema = StructType([*docs.select(*keep).schema.fields, *added.fields])
    carried = "__text_to_map"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        into = to_arrow_schema(schema)
        work = start()
        for rows, texts in text_slices(batches, carried):
            made = [x if isinstance(x, pa.Array) else pa.array(x, into.field(len(keep) + i).type)
                    for i, x in enumerate(work(texts))]
            old = [rows.column(i).cast(into.field(i).type) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*old, *made], schema=into)

    return docs.select(*keep, F.col(text).cast("string").alias(carried)).mapInArrow(run, schema)


class WordCache(dict):
    """Remembers a function's value for each word, in bounded memory: when
    ``limit`` words have gathered, only those of the last half stay at hand."""

    def __init__(self, compute: Callable[[bytes], object], limit: int = 300_000):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, word):
        value = self.old.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[word] = value
        return value
