"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.session import output_path


_RANDOM = np.random.default_rng(11)
# A random number per byte, 0 for the white space that separates words.
BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUE[[9, 10, 11, 12, 13, 32]] = 0
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def word_bounds(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word between ASCII white space."""
    edges = np.flatnonzero(np.diff(BYTE_VALUE[letters] > 0, prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, value: np.ndarray = BYTE_VALUE) -> np.ndarray:
    """64-bit hashes of ascending spans with nothing between them but bytes whose ``value`` is 0, all at once.

    Each byte counts by its place in the span (a polynomial hash).
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(int((ends - starts).max()), BASE)], dtype=np.uint64)
    first = np.r_[0, starts]
    place = np.arange(len(letters)) - np.repeat(first, np.diff(np.r_[first, len(letters)]))
    return mixed(np.add.reduceat(value[letters] * powers[np.minimum(place, len(powers) - 1)], starts))


class SpanIds:
    """Token ids of stretches of text, each encoded once while it stays in the cache.

    The cache is made of a few arrays, so that millions of entries take little
    memory: the ids of all entries, and by sorted hash where an entry's ids
    start and how many there are.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], width: str, entries: int = 2_000_000) -> None:
        self.encode, self.width, self.entries = encode, width, entries
        self._forget()

    def _forget(self) -> None:
        self.ids = np.zeros(0, self.width)
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, spans: list[str]) -> None:
        found = self.encode(spans)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), self.width, int(sizes.sum()))])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.sizes = (
            np.insert(old, at, added) for old, added in ((self.hashes, hashes), (self.starts, starts), (self.sizes, sizes)))

    def find(self, text: bytes, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans of ``text``, one after the other, and how many there are before each span and in all."""
        distinct, first, span = np.unique(hashes, return_index=True, return_inverse=True)
        if max(len(self.hashes), len(self.ids) // 8) > self.entries:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[at] != distinct
        if new.any():
            self._learn(distinct[new], [text[starts[i]:ends[i]].decode() for i in first[new]])
        known = np.searchsorted(self.hashes, distinct)[span]
        sizes = self.sizes[known]
        stops = np.r_[0, np.cumsum(sizes)]
        return self.ids[np.repeat(self.starts[known] - stops[:-1], sizes) + np.arange(stops[-1])], stops


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared work folder and read it back.

    What several later steps use is computed once, and a lost executor costs a
    reread instead of the whole history.
    """
    spark = df.sparkSession
    path = output_path(spark, name, unique=True)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(docs: DataFrame, binary: bool = False) -> DataFrame:
    """``doc_id`` and whole ``text`` only (null text as empty), as UTF-8 bytes if ``binary``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (text.cast("binary") if binary else text).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that few texts are held as Python objects at once."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def map_texts(docs: DataFrame, columns: str, rows: Callable[[list], dict], binary: bool = False) -> DataFrame:
    """Apply ``rows`` to the texts, some hundred at a time.

    ``columns`` is the DDL of the new columns; ``rows`` takes a list of texts
    and returns one list or array per new column, in the same order.
    """
    source = texts(docs, binary)
    id_field = source.schema["doc_id"]
    schema = f"doc_id {id_field.dataType.simpleString()}, {columns}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            new = rows(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), **new})

    return source.mapInArrow(run, schema)
