"""Near duplicates by shared shingles against all pairs of small made-up texts."""

import numpy as np
import pytest

from segmenta.llm import jaccard


def words(text):
    return text.encode().lower().split()


def shingle_set(text, n=5):
    w = words(text or "")
    return {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()


def test_shingle_hashes_are_as_many_as_the_shingles():
    for text in ("", " \n", "One", "a b c d e f a b c d e", "A\tb\x0bc\x1cd é É ß", "x " * 3000, "ab cd", "abcd", "word" * 5000 + " y"):
        assert len(jaccard.shingles(text.encode())) == len(shingle_set(text))
    assert (jaccard.shingles(b"A b") == jaccard.shingles(b" a  B ")).all() and jaccard.shingles(b"ab c") != jaccard.shingles(b"a bc")


@pytest.mark.parametrize("seed", range(2))
def test_groups_match_all_pairs(spark, seed):
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage, texts = list(rng.choice(vocabulary, 60)), []
    for _ in range(6):
        base = list(rng.choice(vocabulary, int(rng.integers(20, 150))))
        for _ in range(14):
            copy = list(base)
            for at in rng.integers(0, len(copy), int(rng.integers(0, 5))):
                copy[at] = str(rng.integers(1 << 30))
            texts.append(" ".join(copy + (passage if rng.random() < 0.3 else [])))
    texts += [texts[0].upper(), texts[0], "", None, "a b", "A b", "c"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n int, key string")
    sets = [shingle_set(t) for t in texts]
    name = list(range(len(texts)))
    linked = [[j for j, b in enumerate(sets) if i == j or a and 100 * len(a & b) >= 80 * len(a | b)] for i, a in enumerate(sets)]
    for _ in texts:
        name = [min(name[j] for j in near) for near in linked]
    assert {tuple(r) for r in jaccard.near_duplicates(docs.repartition(5)).collect()} == {(i, len(s), name[i]) for i, s in enumerate(sets)}
    assert len(set(name)) < len(texts) - 30 and any(len(near) > 3 for near in linked)


def test_an_empty_table_has_no_groups(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
