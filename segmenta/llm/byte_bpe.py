"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

The symbols of a pre-token form a linked list.  Every adjacent pair that the
vocabulary can merge is queued in the bucket of its merge rank.  A two-level
bitmap marks the buckets in use, so find-first-set yields the next rank at
once; entries whose pair has changed meanwhile are stale and skipped.  A
pre-token of n bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import base64
import hashlib
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.common import SpanIds, map_texts, span_hashes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_ENTRIES = 1_000_000
# Any white space as UTF-8.
WHITE_SPACE = rb"(?:\s|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)"
ANY_BYTE = np.random.default_rng(12).integers(1, 1 << 63, 256, np.uint64)
IS_VISIBLE = (np.arange(256) > 32) & (np.arange(256) < 127)
IS_PLAIN, IS_PUNCTUATION = (np.isin(np.arange(256), list(c)) for c in (
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b".,;:!?|*%$&#()-"))


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a rank file on the driver (base64 token and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    end = list(range(1, n + 1))        # end[i]: where the symbol that starts at i ends
    before = list(range(-1, n))        # before[i]: where the symbol left of i starts
    pair: list[int | None] = [None] * n  # pair[i]: rank of the symbol at i with its right neighbour
    # The queue: positions by rank, 256 bits per group of ranks to mark those in use, and a bit per group.
    buckets: dict[int, list[int]] = {}
    used: dict[int, int] = {}
    groups = 0
    changed = range(n - 1)
    while True:
        for i in changed:
            right = end[i]
            rank = pair[i] = rank_of(piece[i:end[right]]) if right < n else None
            if rank is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                group = rank >> 8
                used[group] = used.get(group, 0) | 1 << (rank & 255)
                groups |= 1 << group
        if not groups:
            break
        # The first set bit gives the lowest rank, and its bucket the leftmost position.
        group = (groups & -groups).bit_length() - 1
        bits = used[group]
        rank = group << 8 | (bits & -bits).bit_length() - 1
        i = heappop(buckets[rank])
        if not buckets[rank]:
            del buckets[rank]
            used[group] = bits = bits & bits - 1
            if not bits:
                groups &= groups - 1
        changed = ()
        if pair[i] == rank:  # otherwise the entry is stale
            gone = end[i]
            stop = end[i] = end[gone]
            pair[gone] = None
            if stop < n:
                before[stop] = i
            changed = (i, before[i]) if i else (i,)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class Codec:
    """Encoder and decoder for one vocabulary."""

    # A space inside a longer stretch of white space cannot be cut at on its own.
    UNSAFE = regex.compile(WHITE_SPACE + b" (?:" + WHITE_SPACE + b"|$)")

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.tokens = {i: t for t, i in ranks.items()}
        self.cache = SpanIds(self._ids, "<u4", CACHE_ENTRIES)

    def _ids(self, spans: list[str]) -> list[list[int]]:
        ranks = self.ranks
        return [[i for piece in self.split.findall(span) for i in merge(piece.encode(), ranks)] for span in spans]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text (little-endian unsigned 32-bit)."""
        text = b"".join(texts)
        letters = np.frombuffer(text, np.uint8)
        bounds = np.r_[0, np.cumsum([len(t) for t in texts], dtype=np.int64)]
        whole = np.repeat([bool(self.UNSAFE.search(t)) for t in texts], np.diff(bounds))
        starts = np.unique(np.r_[bounds[:-1], cuts(letters, ~whole)])
        starts = starts[starts < len(text)]
        ids, stops = self.cache.find(text, span_hashes(letters, starts, np.r_[starts[1:], len(text)], ANY_BYTE), starts, np.r_[starts[1:], len(text)])
        places = 4 * stops[np.searchsorted(starts, bounds)]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(places.tolist(), places[1:].tolist())]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def cuts(letters: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Where a pre-token is sure to start: at a space, around a single line break, and at punctuation after a letter or digit."""
    left, right = np.r_[np.uint8(32), letters[:-1]], np.r_[letters[1:], np.uint8(32)]
    at_break = (letters == 10) & IS_VISIBLE[left] & IS_VISIBLE[right]
    begins = (letters == 32) | at_break | np.r_[False, at_break[:-1]] | IS_PLAIN[left] & IS_PUNCTUATION[letters]
    return np.flatnonzero(begins & allowed)


# One codec per Python worker and vocabulary, so its caches serve every task of the worker.
_CODECS: dict[str, Codec] = {}


def _codec(shared) -> Codec:
    name, ranks, pattern = shared.value
    if name not in _CODECS:
        _CODECS.clear()
        _CODECS[name] = Codec(ranks, pattern)
    return _CODECS[name]


def _share(spark: SparkSession, ranks: dict[bytes, int], pattern: str):
    """Send the vocabulary (bounded by its file, about a megabyte) to the executors once."""
    digest = hashlib.sha256(pattern.encode() + b"".join(b"%d %b" % (i, t) for t, i in ranks.items()))
    return spark.sparkContext.broadcast((digest.hexdigest(), ranks, pattern))


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit) of every whole text.

    Null and empty texts have no ids.  No special tokens are made.
    """
    shared = _share(docs.sparkSession, ranks, pattern)

    def rows(batch: list[bytes]) -> dict:
        ids = _codec(shared).encode(batch)
        return {"n_tokens": [len(x) // 4 for x in ids], "ids": ids}

    return map_texts(docs, "n_tokens bigint, ids binary", rows, binary=True)


def decode(encoded: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded`` (the bytes of the text) to the result of :func:`encode`."""
    shared = _share(encoded.sparkSession, ranks, pattern)

    @F.pandas_udf("binary")
    def to_bytes(ids: "pd.Series") -> "pd.Series":
        return ids.map(_codec(shared).decode)

    return encoded.withColumn("decoded", to_bytes("ids"))
