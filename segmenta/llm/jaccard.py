"""Near-duplicate texts by the Jaccard similarity of their word shingles, found by prefix filters under several token orders.

If two sets are similar enough, the first few tokens of both, in any order
that holds for all sets, have one in common.  Three such orders are used:
rarest token first, ascending hash and descending hash.

1. Tokens are counted over all distinct sets.  With the rarest first, a set
   whose beginning holds only tokens of its own can have no partner; this
   settles most sets before any are compared.
2. Sets that share a token of their beginnings are candidates.  They must share
   one under the two other orders as well before all their tokens are compared.
3. Members of one group need not all be compared with each other: each is first
   compared with its neighbour in every list of candidates.  What this links
   forms groups; then only candidates from different groups are left to compare.
   So a large group of near copies costs few comparisons, and no link between
   two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.common import BASE, map_texts, mixed, saved, span_hashes, texts, word_bounds
from segmenta.llm.graph import connected_components

SEEN_SETS = 1_000_000
# Tokens have 48 bits, so that a token and how common it is fit into one long.
TOKEN_BITS, MOST_COMMON = 48, 32_767
PARITY_LONGS = 8
PARITY = [f"bits{i}" for i in range(PARITY_LONGS)]


def shingles(text: bytes, words: int = 5) -> np.ndarray:
    """Sorted distinct 48-bit hashes of the shingles of a whole text, A-Z lower-cased.

    A text of fewer words is one shingle; without words there is none.
    """
    letters = np.frombuffer(text.lower(), np.uint8)
    hashes = span_hashes(letters, *word_bounds(letters))
    if not len(hashes):
        return np.zeros(0, np.int64)
    n = min(words, len(hashes))
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = total * BASE + hashes[i:i + len(total)]
    return np.unique((mixed(total) >> np.uint64(64 - TOKEN_BITS)).view(np.int64))


def parities(tokens: np.ndarray) -> np.ndarray:
    """512 bits: whether an odd number of the set's tokens falls on each.

    Two sets differ in at least as many tokens as these bits differ.
    """
    odd = np.bincount(tokens % (64 * PARITY_LONGS), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _least_overlap(n: int, percent: int) -> int:
    """Tokens that a set of ``n`` must share with any similar set."""
    return -(-percent * n // 100)


def document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``key`` (hash of the set, null if empty) and where the beginnings under the two hash orders end."""
    def describe(batch: list[bytes]) -> dict:
        out: dict[str, list] = {"n": [], "key": [], "low": [], "high": []}
        for text in batch:
            s = shingles(text, words)
            last = len(s) - _least_overlap(len(s), percent)
            for name, value in (("n", len(s)), *(zip(("key", "low", "high"), (
                    xxhash.xxh3_64_intdigest(s) - (1 << 63), int(s[last]), int(s[-1 - last])) if len(s) else (None,) * 3))):
                out[name].append(value)
        return {name: pa.array(v, pa.int64()) for name, v in out.items()}

    return map_texts(docs, "n bigint, key bigint, low bigint, high bigint", describe, binary=True)


def _tokens(docs: DataFrame, words: int) -> DataFrame:
    """``token`` and ``key`` for every token of every set.  Copies of one set are left out as far as a task sees them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                s = shingles(text, words)
                key = xxhash.xxh3_64_intdigest(s) - (1 << 63)
                if len(s) and key not in seen:
                    found.append((key, s))
                    seen.add(key)
            if len(seen) > SEEN_SETS:
                seen.clear()
            if found:
                keys = np.repeat(np.array([k for k, _ in found], np.int64), [len(s) for _, s in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([s for _, s in found])), pa.array(keys)], ["token", "key"])

    return texts(docs, binary=True).select("text").mapInArrow(run, "token bigint, key bigint")


def _comparable(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Sets that can have a partner: ``key``, ``n``, ``low``, ``high``, their ``shared`` tokens (sorted) and their ``first`` ones.

    ``first`` holds the beginning with the rarest token first, without the
    tokens that no other set has, and each token's ``place`` in the set.
    ``bits`` are the parities of the shared tokens, and ``own`` counts the others.
    """
    same = Window.partitionBy("token")
    # Sorted, these numbers give the order with the rarest token first.
    ranked = F.shiftleft(F.least(F.count(F.lit(1)).over(same), F.lit(MOST_COMMON)), TOKEN_BITS) + F.col("token")
    shared = _tokens(docs, words).select("key", ranked.alias("ranked"), (
        F.min("key").over(same) != F.max("key").over(same)).alias("common")).where("common")
    # A list per set, as long as its text at most.
    lists = shared.groupBy("key").agg(F.array_sort(F.collect_set("ranked")).alias("found")).join(sets, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            column = batch.column("found")
            stops = np.cumsum(column.value_lengths().to_numpy()) if len(column) else []
            ranked, start = column.flatten().to_numpy(), 0
            for stop, key, n, low, high in zip(stops, *(batch.column(c).to_pylist() for c in ("key", "n", "low", "high"))):
                own, tokens = n - (stop - start), ranked[start:stop] & (1 << TOKEN_BITS) - 1
                length = min(n - _least_overlap(n, percent) + 1 - own, len(tokens))
                if length > 0:
                    rows.append((key, n, low, high, own, np.sort(tokens).tobytes(), parities(tokens),
                                 tokens[:length], np.arange(own + 1, own + 1 + length)))
                start = stop
            if rows:
                key, n, low, high, own, both, bits, first, place = zip(*rows)
                sizes = np.r_[0, np.cumsum([len(f) for f in first])].astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(first)), pa.array(np.concatenate(place).astype(np.int64))], ["token", "place"])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in (key, n, low, high, own)), pa.array(both, pa.binary()), *map(pa.array, np.stack(bits, axis=1)),
                     pa.ListArray.from_arrays(sizes, pairs)], ["key", "n", "low", "high", "own", "shared", *PARITY, "first"])

    return lists.select("key", "n", "low", "high", "found").mapInArrow(
        run, "key bigint, n bigint, low bigint, high bigint, own bigint, shared binary, " + "".join(f"{c} bigint, " for c in PARITY)
        + "first array<struct<token:bigint,place:bigint>>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("key").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("n", "low", "high", "shared")]), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            names = ("n_a", "n_b", "low_a", "low_b", "high_a", "high_b", "shared_a", "shared_b")
            for n_a, n_b, low_a, low_b, high_a, high_b, a, b in zip(*(batch.column(c).to_pylist() for c in names)):
                a, b = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)
                low, high = min(low_a, low_b), max(high_a, high_b)
                begins = np.isin(a[:np.searchsorted(a, low, "right")], b, assume_unique=True).any() and np.isin(
                    a[np.searchsorted(a, high):], b, assume_unique=True).any()
                both = len(np.intersect1d(a, b, assume_unique=True)) if begins else 0
                keep.append(100 * both >= percent * (n_a + n_b - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``component`` (keys of sets) for every set that has a similar one."""
    comparable = saved(_comparable(docs, sets, words, percent), "jaccard-comparable")
    lists = comparable.select("key", "n", "own", *PARITY, F.inline("first"))
    order = Window.partitionBy("token").orderBy("n", "key")
    neighbours = lists.select(F.col("key").alias("a"), F.lead("key").over(order).alias("b")).where("b IS NOT NULL")
    near = saved(_similar(neighbours.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), comparable, percent), "jaccard-near")
    groups = connected_components(near)

    grouped = lists.join(groups, lists["key"] == groups["node"], "left").select(
        "token", "key", "n", "own", *PARITY, "place", F.coalesce("component", "key").alias("component"))
    grouped = saved(grouped, "jaccard-grouped")
    sizes = grouped.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("token").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    mixed = grouped.join(sizes.select("token", "largest"), "token")
    # The token may be the first that both share only if enough others can follow it in both.  And the
    # sets differ in their own tokens and in as many of the others as their parities.
    apart = "x.own + y.own + " + " + ".join(f"bit_count(x.{c} ^ y.{c})" for c in PARITY)
    possible = f"""x.token = y.token AND x.component <> y.component AND (y.component = y.largest OR x.key < y.key)
        AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)
        AND {100 + percent} * (1 + least(x.n - x.place, y.n - y.place)) >= {percent} * (x.n + y.n)
        AND {100 + percent} * ({apart}) <= {100 - percent} * (x.n + y.n)"""
    across = mixed.where("component <> largest").alias("x").join(mixed.alias("y"), F.expr(possible)).select(
        F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    return connected_components(near.unionByName(_similar(across, comparable, percent)))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over links, for every document.

    Two documents link when their distinct shingles agree to ``percent`` of
    their union.  Null, empty and wordless texts have no shingles and link with
    nothing.  Rows repeated under one id each get their row.
    """
    marked = saved(document_sets(docs, words, percent), "jaccard-sets")
    sets = marked.where("key IS NOT NULL").groupBy("key").agg(*[F.min(c).alias(c) for c in ("n", "low", "high", "doc_id")])
    groups = links(docs, sets.drop("doc_id"), words, percent)
    named = sets.join(groups, sets["key"] == groups["node"], "left").select("key", "doc_id", F.coalesce("component", "key").alias("component"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_key = named.join(first, "component").select("key", "component_id")
    return marked.join(by_key, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
