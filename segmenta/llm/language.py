"""Language identification by prediction by partial matching.

Each language has a context tree over bytes with contexts of up to four bytes.
A byte unseen in a context costs an escape and is coded in the next shorter
one; below the empty context all bytes are equally likely.  The statistics are
frozen after counting, so the code length of every byte in every context is
worked out once, and a text is scored exactly by adding up table entries.

Only contexts that occur are stored.  A sequence of bytes enters a language's
tree if it makes up at least a hundred-thousandth of the language's text, which
bounds the tree however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.common import map_texts, slices

LETTER = regex.compile(r"\p{L}")
ORDERS = range(1, 6)  # lengths of a context with the byte after it
LEAST_SHARE = 1e-5
BLOCK = 1 << 20


def last_bytes(n: int) -> int:
    return (1 << 8 * n) - 1


def sequences(data: bytes) -> Iterator[np.ndarray]:
    """Every byte with the four before it as one number, in blocks; zero bytes precede the text."""
    padded = np.frombuffer(bytes(4) + data, np.uint8)
    for at in range(0, len(data), BLOCK):
        block = padded[at:at + BLOCK + 4].astype(np.int64)
        yield block[:-4] << 32 | block[1:-3] << 24 | block[2:-2] << 16 | block[3:-1] << 8 | block[4:]


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences and their counts over all ``parts``."""
    found, at = np.unique(np.concatenate([s for s, _ in parts]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([n for _, n in parts]), len(found)).astype(np.int64)


def count_sequences(labelled: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``lang``, ``length``, ``sequence`` and ``n`` over all whole texts of ``labelled`` (lang, text), without rare sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                parts.setdefault(lang, []).extend((s, np.ones(len(s))) for s in sequences(text.lower().encode()))
            for lang, found in parts.items():
                if found:
                    sequence, n = summed(found)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n), "sequence": sequence, "n": n})

    longest = labelled.select("lang", "text").mapInArrow(run, "lang string, sequence bigint, n bigint").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    endings = F.array(*[F.struct(F.lit(k).alias("length"), F.col("sequence").bitwiseAND(F.lit(last_bytes(k))).alias("sequence")) for k in ORDERS])
    counts = longest.select("lang", "n", F.inline(endings)).groupBy("lang", "length", "sequence").agg(F.sum("n").alias("n"))
    # The single bytes of a language add up to its length; there are at most 256 of them.
    size = counts.where("length = 1").groupBy("lang").agg(F.sum("n").alias("size"))
    return counts.join(F.broadcast(size), "lang").where(F.col("n") >= least_share * F.col("size")).drop("size")


class ContextTrees:
    """Code lengths in bits of bytes after their contexts, one column per language.

    ``counts`` has the columns of :func:`count_sequences`.  Per length there is
    a sorted table of the sequences with their bits, and one of their contexts
    with the bits of an escape.
    """

    def __init__(self, counts) -> None:
        self.languages = sorted(counts["lang"].unique())
        column = {lang: i for i, lang in enumerate(self.languages)}
        self.bits: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.escapes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        shorter, chance = np.zeros(1, np.int64), np.full((1, len(column)), 1 / 256)
        for k in ORDERS:
            rows = counts[counts["length"] == k]
            found, at = np.unique(rows["sequence"].to_numpy(np.int64), return_inverse=True)
            n = np.zeros((len(found), len(column)))
            n[at, rows["lang"].map(column).to_numpy(np.int64)] = rows["n"]
            contexts, own = np.unique(found >> 8, return_inverse=True)
            kinds, total = np.zeros((2, len(contexts), len(column)))
            np.add.at(kinds, own, n > 0)
            np.add.at(total, own, n)
            total += kinds
            escape = np.where(total > 0, kinds / np.maximum(total, 1), 1)
            # The end of a sequence is at least as frequent as the sequence, so it is in the shorter table.
            before = chance[np.searchsorted(shorter, found & last_bytes(k - 1))]
            chance = np.where(n > 0, n / np.maximum(total, 1)[own], escape[own] * before)
            shorter = found
            self.bits[k] = found, -np.log2(chance).astype(np.float32)
            self.escapes[k] = contexts, -np.log2(escape).astype(np.float32)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        lengths = np.zeros(len(self.languages))
        for left in sequences(text.lower().encode()):
            for k in reversed(ORDERS):
                known, at = _places(self.bits[k][0], left & last_bytes(k))
                lengths += self.bits[k][1][at[known]].sum(0, dtype=np.float64)
                left = left[~known]
                if not len(left):
                    break
                known, at = _places(self.escapes[k][0], left >> 8 & last_bytes(k - 1))
                lengths += self.escapes[k][1][at[known]].sum(0, dtype=np.float64)
            lengths += 8 * len(left)
        return lengths

    def predict(self, text: str) -> tuple[str, float]:
        """The language with the shortest code and its probability among all; ties go to the first by name."""
        if not self.languages or not LETTER.search(text):
            return "und", 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum())


def _places(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in the sorted table, and where."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return table[at] == wanted, at


def learn(labelled: DataFrame, least_share: float = LEAST_SHARE) -> ContextTrees:
    """Trees from all rows of ``labelled`` with a ``lang`` and a ``text``.

    Only counts reach the driver, at most ``1 / least_share`` per language and length.
    """
    return ContextTrees(count_sequences(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), least_share).toPandas())


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1); texts that are null or have no letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def rows(batch: list[str]) -> dict:
        found = list(map(shared.value.predict, batch))
        return {"lang_pred": [lang for lang, _ in found], "score": [score for _, score in found]}

    return map_texts(docs, "lang_pred string, score double", rows)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
