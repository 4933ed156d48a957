"""Benchmark decontamination with the q-gram lemma.

A passage of m characters with at most e edits still shares m - q + 1 - q*e
character q-grams with its original, all on diagonals at most e apart.  Shared
q-grams are counted per benchmark item in overlapping diagonal bands; bands that
reach the bound are verified by banded alignment.

Long items are also searched as overlapping parts, each with an edit budget of
its own, so a text that quotes half of an item, or has a long word of it
replaced, is found as well.

The benchmark is the stated query set.  It goes through in blocks of bounded
size, each sent to all tasks, so it may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 10
FILTER_BITS = 22
# Length of the parts of an item: two fifths of it within these limits.  Shorter stretches occur by chance.
PART_CHARS = 32, 50
OUTSIDE = 0xFFFFFFFF  # stands for positions before and after a text; equals no character
# Per code point: its lower-case form where that is one character, and a space for any white space.
FOLDED = np.array([32 if c.isspace() else ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(1 << 16))], np.uint32)
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def characters(text: str) -> np.ndarray:
    """Code points in lower case, accented letters too, and any white space as a space; positions stay."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < len(FOLDED), FOLDED[np.minimum(codes, len(FOLDED) - 1)], codes)


def q_grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ten characters from each position."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    one = codes.astype(np.uint64)
    two = one[:-1] * MIXERS[0] + one[1:]
    four = two[:-2] * MIXERS[1] + two[2:]
    eight = four[:-4] * MIXERS[2] + four[4:]
    return (eight[:-2] * MIXERS[3] + two[8:]) * MIXERS[0]


def align(item: np.ndarray, region: np.ndarray, band: int, anchor: int | None = None) -> tuple[int, int]:
    """Fewest edits between the item and a stretch of ``region``, and where that stretch ends.

    Cell d of row i stands for region position i + d, so only ``band`` diagonals
    are computed.  The stretch starts at ``anchor``, or anywhere without one.
    """
    far = len(item) + len(region) + 1
    steps = np.arange(band)
    row = np.zeros(band, np.int64) if anchor is None else np.where(steps < anchor, far, steps - anchor)
    padded = np.concatenate([region, np.full(len(item) + band, OUTSIDE, np.uint32)])
    for i, c in enumerate(item):
        kept = row + (padded[i:i + band] != c)
        kept[:-1] = np.minimum(kept[:-1], row[1:] + 1)
        row = np.minimum.accumulate(kept - steps) + steps
    best = int(row.argmin())
    return int(row[best]), len(item) + best


def part_length(sizes):
    return np.clip(sizes * 2 // 5, *PART_CHARS)


def parts(size: int) -> list[tuple[int, int]]:
    """Start and end of the overlapping parts of an item, the last one at its end; none for short items."""
    length = int(part_length(size))
    if size <= length:
        return []
    return [(at, at + length) for at in [*range(0, size - length, length // 8), size - length]]


@dataclass
class Items:
    """One block of the benchmark with its q-gram index."""

    ids: list
    texts: list[np.ndarray]
    edit_share: float

    def _budget(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edits allowed in texts of these sizes, and how many q-grams they then share at least."""
        # Short texts get a smaller budget, so that one shared q-gram at least is required.
        edits = np.minimum((sizes * self.edit_share).astype(np.int64), (sizes - Q) // Q)
        return edits, sizes - Q + 1 - Q * edits

    def __post_init__(self) -> None:
        sizes = np.array([len(t) for t in self.texts])
        self.edits, self.bound = self._budget(sizes)
        self.part_edits, self.part_bound = self._budget(np.minimum(part_length(sizes), sizes))
        grams = [q_grams(t) for t in self.texts]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.grams, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def _bands(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Item, first diagonal, number of hits and their places in the item, of every band that may hold the item or a part."""
        grams = q_grams(codes)
        places = np.flatnonzero(self.maybe[grams >> np.uint64(64 - FILTER_BITS)])
        found = np.searchsorted(self.grams, grams[places])
        found[found == len(self.grams)] = 0
        hit = self.grams[found] == grams[places]
        places, found = places[hit], found[hit]
        # Stretches of the text keep the list of hits short, however long the text is; half of each overlaps the next.
        longest = int(max(map(len, self.texts))) * 2
        for start in range(0, len(codes), max(longest, 1 << 16)):
            a, b = np.searchsorted(places, [start, start + max(longest, 1 << 16) + longest])
            times = self.times[found[a:b]]
            if not len(times):
                continue
            entry = np.repeat(self.first[found[a:b]] - np.cumsum(times) + times, times) + np.arange(times.sum())
            item = self.item[entry]
            diagonal = np.repeat(places[a:b], times) - self.at[entry] + longest
            half = self.edits[item] + 1
            band = diagonal // half
            keys, n = np.unique(np.concatenate([item << 40 | band, item << 40 | band - 1]), return_counts=True)
            items = keys >> 40
            enough = n >= np.minimum(self.bound, self.part_bound)[items]
            for i, k, hits in zip(items[enough].tolist(), (keys[enough] & (1 << 40) - 1).tolist(), n[enough].tolist()):
                here = (item == i) & ((band == k) | (band == k + 1))
                yield i, k * (int(self.edits[i]) + 1) - longest, hits, np.unique(self.at[entry[here]])

    @staticmethod
    def _match(item: np.ndarray, edits: int, diagonal: int, width: int, padded: np.ndarray, margin: int) -> tuple[int, int, int] | None:
        """``(edits, start, end)`` of ``item`` on one of ``width`` diagonals, if within its budget."""
        start = max(0, diagonal - edits + margin)
        room = width + 2 * edits + 1
        region = padded[start:start + len(item) + room]
        exact = region.tobytes().find(item.tobytes())
        if exact >= 0 and exact % 4 == 0:
            cost, first, stop = 0, exact // 4, exact // 4 + len(item)
        else:
            cost, stop = align(item, region, room)
            if cost > edits:
                return None
            back = np.concatenate([np.full(edits, OUTSIDE, np.uint32), region[:stop][::-1]])
            first = stop - (align(item[::-1], back, 2 * edits + 1, edits)[1] - edits)
        shift = start - margin
        return cost, max(0, first + shift), min(len(padded) - 2 * margin, stop + shift)

    def _joined(self, i: int, found: list[tuple], codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(edits, start, end)`` of each stretch covered by overlapping parts ``(start, end, offset, length, edits)`` of item ``i``."""
        runs: list[list] = []
        for a, b, offset, length, cost in sorted(found):
            run = runs[-1] if runs else None
            # Parts go on from each other only if they also do so in the item.
            if run and a < run[1] and run[2] <= offset <= run[3] and abs((a - run[0]) - (offset - run[2])) <= run[4] + cost:
                run[1], run[3], run[4] = max(run[1], b), max(run[3], offset + length), run[4] + cost
            else:
                runs.append([a, b, offset, offset + length, cost])
        for a, b, first, last, most in runs:
            if most:
                region = np.concatenate([np.full(most, OUTSIDE, np.uint32), codes[a:b + most]])
                cost, stop = align(self.texts[i][first:last], region, 2 * most + 1, most)
                yield cost, a, min(len(codes), a + stop - most)
            else:
                yield 0, a, b

    def find(self, text: str) -> list[tuple]:
        """``(item id, start, end, edits)`` of every passage within the edit budget, the best of those that overlap."""
        codes, passages, partial = characters(text), {}, {}
        margin = 4 * int(self.edits.max()) + 4
        padded = np.concatenate([np.full(margin, OUTSIDE, np.uint32), codes, np.full(margin, OUTSIDE, np.uint32)])
        bands = list(self._bands(codes))
        for i, diagonal in {(i, diagonal) for i, diagonal, hits, _ in bands if hits >= self.bound[i]}:
            edits = int(self.edits[i])
            match = self._match(self.texts[i], edits, diagonal, 2 * edits + 2, padded, margin)
            if match:
                passages.setdefault(i, set()).add(match)
        # Parts count only outside of whole items.
        for i, diagonal, _, places in bands:
            edits, width = int(self.part_edits[i]), 2 * int(self.edits[i]) + 2
            for first, last in parts(len(self.texts[i])):
                shared = np.searchsorted(places, last - Q + 1) - np.searchsorted(places, first)
                middle = diagonal + (first + last) // 2
                if shared < self.part_bound[i] or any(a <= middle < b for _, a, b in passages.get(i, ())):
                    continue
                match = self._match(self.texts[i][first:last], edits, diagonal + first, width, padded, margin)
                if match:
                    partial.setdefault(i, set()).add((*match[1:], first, last - first, match[0]))
        out = []
        for i in passages.keys() | partial.keys():
            taken: list[tuple] = []
            for spans in sorted(passages.get(i, ())), sorted(self._joined(i, partial.get(i, ()), codes), key=lambda p: (p[1] - p[2], p)):
                for cost, a, b in spans:
                    if all(b <= x or y <= a for _, x, y in taken):
                        taken.append((cost, a, b))
            out += [(self.ids[i], a, b, cost) for cost, a, b in taken]
        return sorted(out, key=lambda p: (p[1], p[2], str(p[0])))


def _blocks(benchmark: DataFrame, edit_share: float, min_chars: int, block_chars: int) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where(F.length("text") >= min_chars).distinct().toLocalIterator():
        if ids and size + len(row["text"]) > block_chars:
            yield Items(ids, texts, edit_share)
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(characters(row["text"]))
        size += len(row["text"])
    if ids:
        yield Items(ids, texts, edit_share)


def _searcher(shared):
    def search(texts: pd.Series) -> pd.Series:
        names = "item_id", "start", "end", "edits"
        return texts.map(lambda t: [dict(zip(names, p)) for p in shared.value.find(t or "")])

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.06, min_chars: int = 30, block_chars: int = 2_000_000) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``passages`` (item_id, start, end, edits) for every row.

    Positions are code points of the whole text.  Null and empty texts have no
    passages.  A passage is a whole item or the longest stretch of one that the
    text holds.  Items below ``min_chars`` characters occur by chance and are not
    searched; nor are null ones.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    passages = f"array<struct<item_id:{kind},start:bigint,end:bigint,edits:bigint>>"
    found = docs.select(F.struct("*").alias("row"), F.expr(f"CAST(array() AS {passages})").alias("passages"))
    for items in _blocks(benchmark, edit_share, min_chars, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        found = found.withColumn("passages", F.concat("passages", F.pandas_udf(_searcher(shared), passages)(F.col("row.text"))))
    return found


def clean(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    return find_passages(docs, benchmark, **limits).where(F.size("passages") == 0).select("row.*")
