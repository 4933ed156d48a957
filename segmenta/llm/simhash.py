"""SimHash near-duplicate detection with deletion-variant signatures.

Two fingerprints at most ``max_bits`` bits apart are linked.  The 64 bits are
cut into just two segments: of three differing bits at most one can fall into
one of them.  So each segment is indexed once per position with that bit
deleted (a one-wildcard variant), an equality join on the variants finds every
pair, and the exact distance is checked in the join.

Copies collapse to one fingerprint before the search.  A variant shared by more
than ``bucket`` fingerprints is not paired up: its members are indexed again on
variants of their remaining bits, which differ by at most ``max_bits`` as well,
until the buckets are small.  No pair is lost and none is found twice.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.common import map_texts, saved
from segmenta.llm.graph import connected_components

SEED = 42
TASK_ROWS = 20_000  # fingerprints whose variants one task makes


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles, as a signed integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its ``fp``; null and wordless texts have fingerprint 0."""
    return map_texts(docs, "fp bigint", lambda ts: {"fp": [fingerprint(t, shingle_words) for t in ts]}, binary=True)


def _segment(key: str) -> str:
    """Offset of the indexed segment, which a variant's key begins with."""
    return f"CAST(shiftright({key}, 40) AS int)"


def _variants(rows: DataFrame, level: int) -> DataFrame:
    """Cut the bits not yet fixed in two and index each half with one bit deleted.

    A key holds the segment's offset, the deleted bit and the other bits, so
    that a variant is its fingerprint and its keys and nothing else.
    """
    width = 32 >> level
    mask = (1 << width) - 1
    free = f"({_segment(f'key{level - 1}')} ^ {2 * width})" if level else "0"
    return (
        rows.withColumn("s", F.explode(F.expr(f"array({free}, {free} + {width})")))
        .withColumn("wild", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
        .withColumn(f"key{level}", F.expr(
            f"(shiftrightunsigned(fp, s) & {mask}L & ~shiftleft(1L, wild))"
            " | shiftleft(CAST(wild AS bigint), 32) | shiftleft(CAST(s AS bigint), 40)"))
        .drop("s", "wild")
    )


def _found_here(level: int) -> str:
    """Of all variants in which a pair meets, accept one: the lower half if it qualifies, and the
    deleted bit that differs (bit 0 if none does)."""
    width = 32 >> level
    mask, key, s = (1 << width) - 1, f"a.key{level}", _segment(f"a.key{level}")
    x = "(a.fp ^ b.fp)"
    return (f"((shiftright({key}, 32) & 255) = 0 OR (shiftrightunsigned({x}, {s}) & {mask}L) <> 0)"
            f" AND (({s} & {width}) = 0 OR bit_count(shiftrightunsigned({x}, {s} ^ {width}) & {mask}L) > 1)")


def linked_pairs(distinct: DataFrame, max_bits: int = 3, bucket: int = 256) -> DataFrame:
    """Each pair ``a`` < ``b`` of distinct fingerprints (column ``fp``) at most ``max_bits`` bits apart, once.

    ``max_bits`` is 1 to 3, which two segments cover.  At the last of four
    levels at most 8 bits of a variant are open, which bounds its bucket at 256.

    Each fingerprint has 64 variants, so the fingerprints are dealt out to many
    tasks first.  The variants' files are far smaller than their rows, and Spark
    judges by the files what it can broadcast; hence the merge joins.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("two segments find pairs that differ in 1 to 3 bits")
    rows, found = distinct.select("fp").repartition(1 + distinct.count() // TASK_ROWS, "fp"), None
    for level in range(4):
        keys = [f"key{i}" for i in range(level + 1)]
        variants = _variants(rows, level)
        sizes = variants.groupBy(keys).count().where("count > 1")
        shared = saved(variants.join(sizes.hint("merge"), keys), f"simhash-variants-{level}")
        small = shared if level == 3 else shared.where(F.col("count") <= bucket)
        near = " AND ".join([f"a.{k} = b.{k}" for k in keys] + ["a.fp < b.fp", f"bit_count(a.fp ^ b.fp) <= {max_bits}"]
                            + [_found_here(i) for i in range(level + 1)])
        pairs = small.alias("a").join(small.alias("b").hint("merge"), F.expr(near)).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
        found = pairs if found is None else found.unionByName(pairs)
        rows = shared.where(F.col("count") > bucket).drop("count")
        if level == 3 or rows.isEmpty():
            return found


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` bits.  Wordless and null texts share fingerprint 0 and are
    linked like any other.  A null ``doc_id`` is never a component's name unless
    all its members have none; repeated rows each get their row.
    """
    marked = saved(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    names = connected_components(linked_pairs(distinct, max_bits))
    named = distinct.join(names.hint("merge"), distinct["fp"] == names["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = named.join(first, "component").select("fp", "component_id")
    return marked.join(by_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest id stays.

    Rows repeated under one id count as one document.  Rows without an id stay.
    """
    dropped = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
