"""How far the sources of a language differ in their words.

Every source (group) and every language as a whole gives each of the
language's kept terms a share of a billion, smoothed by one.  Two shares p and
q differ by ``floor((p - q)^2 / q)``.

Groups are compared pair by pair.  A group is stored as sorted arrays of term
numbers and counts; the two groups of a pair meet in one task, which searches
the shorter array in the longer one and prices three kinds of terms in both
directions: those that both groups have, those of one group only, and those
that neither has (they all cost the same, so they are only counted).  Terms
are dealt into blocks of bounded size, so no task holds a whole vocabulary.

All arithmetic is in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.common import saved, slices

ONE = 1_000_000_000
# Term numbers of a block fit into 16 bits.
BLOCK_TERMS, BLOCK_ROWS = 50_000, 1_000_000
FLUSH_TERMS = 400_000
# A-Z to lower case; all other ASCII characters but a-z separate terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, lower-cased, and of characters beyond ASCII."""
    return text.translate(LETTERS).split()


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(ONE * (counts + 1) / total)`` without overflow: long division by three digits at a time."""
    rest = np.asarray(counts, np.int64) + 1
    out = rest // total
    rest = rest % total
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (rows with it); nulls count as ''."""
    text = [F.coalesce(F.col(c), F.lit("")).cast(t).alias(c) for c, t in (("lang", "string"), ("source", "string"), ("text", "binary"))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, rows) in found.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(n), pa.string()), "source": pa.array([source] * len(n), pa.string()), "term": pa.array(list(n), pa.binary()).cast(pa.string()),
                    "n": pa.array(list(n.values()), pa.int64()), "docs": pa.array([rows[t] for t in n], pa.int64())})
            found.clear()

        for batch in slices(batches):
            groups: dict[tuple, list] = {}
            for lang, source, t in zip(*(batch.column(i).to_pylist() for i in range(3))):
                groups.setdefault((lang, source), []).append(terms(t))
            for key, texts in groups.items():
                n, rows = found.setdefault(key, (Counter(), Counter()))
                n.update(chain.from_iterable(texts))
                rows.update(chain.from_iterable(map(set, texts)))
            if sum(len(n) for n, _ in found.values()) > FLUSH_TERMS:
                yield from flush()
        yield from flush()

    return docs.select(*text).mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``lang_n`` (in all sources) of the terms that a language keeps.

    ``leads`` is true in one row per term.  One shuffle by term serves the counts of the sources and of the language.
    """
    in_lang = Window.partitionBy("lang", "term")
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return counts.select(
        "lang", "source", "term", "n", F.sum("n").over(in_lang).alias("lang_n"), F.sum("docs").over(in_lang).alias("docs"),
        (F.min("source").over(in_lang) == F.col("source")).alias("leads")).where(F.col("docs") >= least_docs).drop("docs")


def _arrays(block: pa.Table) -> pa.Table:
    """Number the terms of a block; one row per source with its sorted term numbers (16 bits) and counts (64 bits)."""
    numbers = pc.index_in(block["term"], value_set=pc.unique(block["term"])).to_numpy()
    coded = block["source"].combine_chunks().dictionary_encode()
    source, n = coded.indices.to_numpy(), block["n"].to_numpy()
    order = np.lexsort((numbers, source))
    cuts = np.flatnonzero(np.diff(source[order], prepend=-1))
    parts = [order[a:b] for a, b in zip(cuts, [*cuts[1:], len(order)])]
    return pa.table({
        "lang": block["lang"].slice(0, 1).take([0] * len(parts)), "block": block["block"].slice(0, 1).take([0] * len(parts)),
        "source": coded.dictionary.take(pa.array(source[[p[0] for p in parts]])),
        "ids": pa.array([numbers[p].astype("<u2").tobytes() for p in parts], pa.binary()),
        "counts": pa.array([n[p].astype("<i8").tobytes() for p in parts], pa.binary())})


def _compare(one: pa.Table, other: pa.Table) -> pa.Table:
    """Price one block of terms for a pair of groups, both ways (``there``: terms of ``other`` seen from ``one``)."""
    row = (one if one.num_rows else other).select(["lang", "a", "b", "total_a", "total_b"]).slice(0, 1)
    _, _, _, total_a, total_b = (c[0].as_py() for c in row.columns)
    sides = []
    for table in (one, other):
        have = table.num_rows > 0
        sides.append([np.frombuffer(table[c][0].as_py() if have else b"", kind) for c, kind in (("ids", "<u2"), ("counts", "<i8"))])
    (ids_a, n_a), (ids_b, n_b) = sides
    short, long = (ids_a, ids_b) if len(ids_a) <= len(ids_b) else (ids_b, ids_a)
    at = np.searchsorted(long, short)
    hit = np.flatnonzero(long[np.minimum(at, len(long) - 1)] == short) if len(long) else np.zeros(0, np.int64)
    both_a, both_b = (hit, at[hit]) if short is ids_a else (at[hit], hit)
    p_a, p_b, none_a, none_b = shares(n_a, total_a), shares(n_b, total_b), shares(0, total_a), shares(0, total_b)
    only_a, only_b = np.delete(p_a, both_a), np.delete(p_b, both_b)
    there = difference(p_a[both_a], p_b[both_b]).sum() + difference(only_a, none_b).sum() + difference(none_a, only_b).sum()
    back = difference(p_b[both_b], p_a[both_a]).sum() + difference(none_b, only_a).sum() + difference(only_b, none_a).sum()
    seen = len(ids_a) + len(ids_b) - len(hit)
    return row.select(["lang", "a", "b"]).append_column("there", pa.array([there], pa.int64())).append_column(
        "back", pa.array([back], pa.int64())).append_column("seen", pa.array([seen], pa.int64()))


def divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of every group.

    Part ``pair`` has a row for each other source of the language; part
    ``term`` the ``top_terms`` terms that are more frequent in the group than
    in its language.  A language keeps the terms of at least ``least_docs`` of
    its documents; without kept terms all pairs have value 0.  Null ``text``,
    ``lang`` and ``source`` count as ''.
    """
    rows = saved(kept_terms(docs, least_docs), "divergence-terms")
    langs = rows.groupBy("lang").agg(
        F.count_if("leads").alias("v"), F.count(F.lit(1)).alias("rows"), F.sum("n").alias("lang_total"))
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    sums = rows.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select(*names).distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", F.coalesce("v", F.lit(0)).alias("v"), F.greatest(F.expr(f"v div {BLOCK_TERMS}"), F.expr(f"rows div {BLOCK_ROWS}")).alias("blocks"), (F.coalesce("n", F.lit(0)) + F.coalesce("v", F.lit(0))).alias("total"),
        (F.col("lang_total") + F.col("v")).alias("lang_total"))
    groups = saved(groups, "divergence-groups")
    return _pairs(rows, groups).unionByName(_terms(rows, groups, top_terms))


def _pairs(rows: DataFrame, groups: DataFrame) -> DataFrame:
    a = groups.select("lang", F.col("source").alias("a"), F.col("total").alias("total_a"), "v")
    b = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    pairs = saved(a.join(b, "lang").where("a < b"), "divergence-pairs")
    blocks = rows.join(groups.select("lang", "source", "blocks"), ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks") + 1).alias("block"), "source", "term", "n").groupBy("lang", "block")
    arrays = saved(blocks.applyInArrow(_arrays, "lang string, block bigint, source string, ids binary, counts binary"), "divergence-arrays")
    keys = ["lang", "a", "b", "block"]
    # New aliases keep the columns of the two sides apart, which come from the same table.
    columns = [*keys, "total_a", "total_b", "ids", "counts"]
    sides = [arrays.withColumnRenamed("source", side).join(pairs, ["lang", side]).select(*[F.col(c).alias(c) for c in columns]).groupBy(*keys)
             for side in "ab"]
    tasks = sides[0].cogroup(sides[1]).applyInArrow(_compare, "lang string, a string, b string, there bigint, back bigint, seen bigint")
    priced = pairs.join(tasks.groupBy("lang", "a", "b").agg(*[F.sum(c).alias(c) for c in ("there", "back", "seen")]), ["lang", "a", "b"], "left")

    def absent(p: str, q: str):
        """What the terms cost that neither group has."""
        p, q = (f"(1 + {ONE} div {total})" for total in (p, q))
        return F.expr(f"IF(v = 0, 0, (v - coalesce(seen, 0)) * ((({p} - {q}) * ({p} - {q})) div {q}))")

    both = F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item"), (F.coalesce("there", F.lit(0)) + absent("total_a", "total_b")).alias("value")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item"), (F.coalesce("back", F.lit(0)) + absent("total_b", "total_a")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return priced.select("lang", F.inline(both)).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _terms(rows: DataFrame, groups: DataFrame, top_terms: int) -> DataFrame:
    def share(n: str, total: str) -> str:
        # A product beyond 64 bits needs the slower decimals.
        return f"""1 + IF({n} < 9000000000, {ONE} * ({n} + 1) div {total}, CAST((CAST({n} + 1 AS decimal(19,0)) * {ONE}) div {total} AS bigint))"""

    priced = rows.join(groups, ["lang", "source"]).withColumns({"p": F.expr(share("n", "total")), "q": F.expr(share("lang_n", "lang_total"))})
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return priced.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value"),
    ).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
