"""Source divergence and whitening against plain restatements on small rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta.llm import divergence, whitening


def expected_divergence(rows, least_docs, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def share(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 1) // (total + len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // q

        own = share(counts[lang, source])
        others = {s: share(counts[lang, s]) for g, s in groups if g == lang and s != source}
        pairs = [(s, sum(f(own[t], q[t]) for t in kept)) for s, q in others.items()]
        whole = share(sum((counts[g] for g in groups if g[0] == lang), Counter()))
        words = [(t, f(own[t], whole[t])) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, items, most in (("pair", pairs, None), ("term", words, top)):
            ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
            out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def test_divergence_matches_a_plain_restatement(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 5)
    rng = np.random.default_rng(4)
    words = [*"abcdefghijklmnopq", "Été", "ÉTÉ", "naïve", "日本"]
    rows = [(" 1-".join(rng.choice(words, int(n))), rng.choice(["en", "fr"]), rng.choice(["x", "y", "z"])) for n in rng.integers(1, 40, 60)]
    rows = [tuple(map(str, r)) for r in rows] + [(None, "en", "silent"), ("A a\x00B", None, None), ("", None, "x"), ("12", "de", "x"), ("c", "de", "y")]
    docs = spark.createDataFrame([(*r, 7, "t") for r in rows], "text string, lang string, source string, term int, n string")
    assert {tuple(r) for r in divergence.divergence(docs, 3, 4).collect()} == expected_divergence(rows, 3, 4)
    assert divergence.divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    for n, total in ((0, 1), (10**12, 3 * 10**12 + 1), (7, 9)):
        assert int(divergence.shares(np.array([n]), total)[0]) == 1 + 10**9 * (n + 1) // total


@pytest.mark.parametrize("weighted", [False, True])
def test_whitening_matches_numpy(spark, weighted):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(90, 5)) @ rng.normal(size=(5, 5)) + 3).tolist()
    data += data[:1] * 30
    rows = [(i, v) for i, v in enumerate(data)] + [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [float("nan"), 1.0, 1.0, 1.0, 1.0]), (903, [1.0]), (904, [])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<double>, x string")
    got = whitening.whiten(vectors, 3, weighted).toPandas()
    x = np.floor(64 * np.array(data)).astype(int) + 1_000_000
    fit = x if weighted else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(got.vec_id) == set(range(120)) and (got.n == len(fit)).all() and (got.identity_error < 1e-9).all()
    for c in (1, 2, 3):
        part = got[got.component == c].sort_values("vec_id")
        want = (x - fit.mean(axis=0)) @ axes[:, -c] / np.sqrt(values[-c])
        assert np.allclose(np.abs(part.whitened), np.abs(want)) and abs(part.whitened @ want) > 0.999 * (want @ want)
        assert np.allclose(part.explained, values[-c] / values.sum())
        assert part.deviation.tolist() == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance_or_rows_is_empty(spark):
    same = spark.range(3).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("embedding"))
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0
