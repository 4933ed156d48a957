"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

Ids are replaced by their rank in corpus frequency, so frequent ones take one
byte.  A value takes 1 to 4 data bytes; the lengths of four values share a
control byte, and control bytes are stored apart from the data.  The decoder
looks control bytes up in a table and gathers all values of a batch at once.

The files hold one row per document in ascending ``doc_id`` order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmenta.llm.common import SpanIds, saved, slices, span_hashes, texts, word_bounds

IS_PUNCTUATION, IS_PLAIN = (np.isin(np.arange(256), list(c)) for c in (b".,;:!?|*%$&#", b"0123456789abcdefghijklmnopqrstuvwxyz"))

# Bytes of each of the four values that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    used = np.arange(4) <= codes[:, None]
    data = values.view(np.uint8).reshape(-1, 4)[used]
    codes = np.pad(codes, (0, -len(codes) % 4)).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that :func:`pack` stored."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


class WordEncoder:
    """Ids of whole texts, word by word.

    The tokenizer drops white space and never joins words across it, so each
    distinct word is tokenized once while it stays in the cache.  The words of
    many texts are looked up together, by their hashes.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.width = "<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        self.cache = SpanIds(self._ids, self.width)

    def _ids(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        text = b"\n".join(texts).lower()
        letters = np.frombuffer(text, np.uint8)
        starts, ends = parts(letters)
        ids, stops = self.cache.find(text, span_hashes(letters, starts, ends), starts, ends)
        text_ends = np.cumsum([len(t) + 1 for t in texts])[:-1]
        return np.split(ids, stops[np.searchsorted(starts, text_ends)])


def parts(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word, with the punctuation after it as a part of its own.

    The tokenizer cuts there too if an ASCII letter or digit comes before.
    After other characters it may not: a mark, for one, joins the punctuation.
    """
    starts, ends = word_bounds(letters)
    cuts = ends.copy()
    while (more := (cuts > starts) & IS_PUNCTUATION[letters[cuts - 1]]).any():
        cuts[more] -= 1
    cuts = cuts[(cuts > starts) & (cuts < ends) & IS_PLAIN[letters[cuts - 1]]]
    return np.sort(np.r_[starts, cuts]), np.sort(np.r_[ends, cuts])


# One encoder per Python worker, so its caches serve every task of the worker.
_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(shared) -> WordEncoder:
    name, definition = shared.value
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = WordEncoder(definition)
    return _ENCODERS[name]


def encoded_texts(docs: DataFrame, shared, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text with ``end_id`` after it, in as many bytes an id as the vocabulary needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            encoder = _encoder(shared)
            end = np.array([end_id], encoder.width).tobytes()
            found = [ids.tobytes() + end for ids in encoder.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "ids"])

    source = texts(docs, binary=True)
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids binary")


def id_counts(encoded: DataFrame, width: str) -> DataFrame:
    """``id`` and ``n``, its occurrences over all texts, end ids included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": counts[seen]})

    return encoded.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, definition: str, end_id: int) -> tuple[DataFrame, np.ndarray]:
    """Encode every whole text, append ``end_id`` and write the files in ascending ``doc_id`` order.

    ``definition`` is the content of a tokenizer file.  Returns the file table
    (``doc_id, part, start_in_part, n_tokens, control, data``) and the ids by frequency rank,
    which decoding needs; their number is bounded by the vocabulary.  Null and
    empty texts hold the end id alone; rows without ``doc_id`` come first, and
    rows repeated under one id are all written, ordered by their ids.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((hashlib.sha256(definition.encode()).hexdigest(), definition))
    width = WordEncoder(definition).width
    encoded = saved(encoded_texts(docs, shared, end_id), "token-ids")
    by_rank = np.array([r.id for r in id_counts(encoded, width).orderBy(F.desc("n"), "id").collect()] or [end_id], "<u4")
    rank_of = np.zeros(int(by_rank.max()) + 1, "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [np.frombuffer(t.as_buffer(), width) for t in batch.column(1)]
            packed = [pack(ranks.value[x]) for x in ids]
            counts = np.array([len(x) for x in ids], np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "part": pa.array([part] * len(ids), pa.int32()),
                "start_in_part": written + np.cumsum(counts) - counts, "n_tokens": counts,
                "control": pa.array([c for c, _ in packed], pa.binary()), "data": pa.array([d for _, d in packed], pa.binary())})
            written += int(counts.sum())

    kind = ordered.schema["doc_id"].dataType.simpleString()
    files = ordered.mapInArrow(run, f"doc_id {kind}, part int, start_in_part bigint, n_tokens bigint, control binary, data binary")
    return saved(files, "token-files"), by_rank


def read_token_files(files: DataFrame, by_rank: np.ndarray) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    ids_by_rank = files.sparkSession.sparkContext.broadcast(by_rank)
    # One row per file part: their running total places each part in the whole corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    @F.pandas_udf("binary")
    def ids(control: pd.Series, data: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([ids_by_rank.value[unpack(*row)].tobytes() for row in zip(control, data, n)])

    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens",
        ids("control", "data", "n_tokens").alias("ids"))
