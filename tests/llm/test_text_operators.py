"""Text operators against plain restatements on small rows, odd ones included."""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from segmenta.llm import byte_bpe, decontaminate, graph, language, line_dedup, pii, quality, secrets, simhash, token_files, toxicity

SCHEMA = "doc_id bigint, text string, words string"
WORDS = "amber birch cedar delta ember fjord grove heath inlet junco".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None), (0, texts[0] if texts else None, "x")], schema)


def test_repeated_line_runs_match_brute_force(spark):
    rng = np.random.default_rng(7)
    lines = [prose(i, int(n)) for i, n in enumerate(rng.integers(1, 9, 12))]
    texts = ["\n".join(rng.choice(lines[:5] + [""], 30)) for _ in range(6)] + ["", prose(1, 40), prose(1, 40)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, texts), 12).where("doc_id IS NOT NULL").collect()}
    places = [(d, i, x) for d, t in enumerate(texts) for i, x in enumerate(t.split("\n")) if x.strip()]
    seen, gone = set(), set()
    for at, (doc, _, _) in enumerate(places):
        new, words = [], 0
        for stop in range(at, len(places)):
            if places[stop][0] != doc:
                break
            words += len(places[stop][2].split())
            run = tuple(p[2] for p in places[at:stop + 1])
            if words >= 12:
                if run in seen:
                    gone.update(p[:2] for p in places[at:stop + 1])
                new.append(run)
        seen.update(new)
    want = {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in enumerate(texts)}
    assert gone and got == want


def test_secret_spans_match_regular_expressions(spark):
    # Credentials made up for the test.
    texts = ["é password = 'hunter22' and secret=token: abcdefgh", "AKIA" + "Q7" * 9 + " " + "0af3" * 7, "token: abc", "",
             "user: maria key " + "aB3/" * 10, "only " + "aB3/" * 10]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.scan(table(spark, texts)).where("doc_id IS NOT NULL").collect()}
    names = {k.name for k in secrets.STRONG}
    for i, text in enumerate(texts):
        want = [("assign", *m.span()) for m in re.finditer(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in got[i] if s[0] in names] == sorted(want, key=lambda s: s[1])
    assert {s[0] for s in got[4]} == {"account", "random"} and got[5] == []


def test_benchmark_passages_are_found_with_edits(spark):
    items = [prose(100 + i, 30) for i in range(5)]
    edited = items[1][:50] + "x" + items[1][52:]
    items[2] = items[2].replace("e", "é")
    texts = [f"{prose(1, 50)} {items[0]} end", f"{edited} {prose(2, 9)}", prose(3, 400), "", items[2].upper()]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(9, None)], "item_id bigint, text string")
    rows = decontaminate.find_passages(table(spark, texts), benchmark, block_chars=300).select("row.doc_id", F.inline("passages")).distinct().collect()
    found = {(r.doc_id, r.item_id): (r.start, r.end, r.edits) for r in rows}
    start = len(prose(1, 50)) + 1
    assert set(found) == {(0, 0), (1, 1), (4, 2)}
    assert found[0, 0] == (start, start + len(items[0]), 0) and found[1, 1] == (0, len(edited), 2)
    assert decontaminate.clean(table(spark, texts), benchmark).columns == ["doc_id", "text", "words"]


def test_parts_of_benchmark_items_are_found():
    long, short = prose(200, 40), prose(201, 15)[:81]
    items = decontaminate.Items([1, 2], [decontaminate.characters(t) for t in (long, short)], 0.06)
    half = long[:len(long) // 2]
    before = f"{prose(1, 30)}. "
    [(item, start, end, edits)] = items.find(f"{before}{half}# {prose(2, 30)}")
    # The stretch may go on beyond the quoted half as far as the edit budget of one part allows.
    assert item == 1 and start == len(before) and abs(end - start - len(half)) <= 3 and edits <= 3
    word = short.split()[7]
    changed = short.replace(word, "extraordinarily", 1)
    assert {p[0] for p in items.find(changed)} == {2} and items.find(short) == [(2, 0, len(short), 0)]
    assert items.find(long[:25] + prose(3, 90)) == []


def test_surrogates_are_consistent_and_distinct(spark):
    # Addresses and numbers made up for the test.
    texts = ["Mail Ana.B@corp.example or +1 (555) 010-2233.", "ana.b@corp.example; Mrs Jane Miller; +1 555 010 2233", "plain text", ""]
    out = {r.doc_id: r for r in pii.replace_entities(table(spark, texts), b"k").where("doc_id IS NOT NULL").collect()}
    first, second = pii.entities(out[0].text), pii.entities(out[1].text)
    assert [e[:2] for e in first] == [e[:2] for e in second if not e[0].startswith("name")]
    assert "corp" not in out[0].text and "Miller" not in out[1].text and "(" in out[0].text and out[2].text == texts[2]
    many = spark.range(400).select(F.lit("ip").alias("kind"), F.concat(F.lit("10.0.0."), "id").alias("form"))
    assert pii.assign_surrogates(many, b"k").select("surrogate").distinct().count() == 400


def test_all_mentions_of_a_titled_person_are_replaced_alike(spark):
    # People made up for the test.
    texts = ["Mrs Jane Miller met us. Miller signed, Ms Miller paid; Jane's car, the Millers, JANE MILLER, Jane.Miller@corp.example",
             "Miller Road. Frau Dr. Miller-O'Hara und Herr von Berg, Bergs Hut", "Miller and Jane", "Госпожа Анна Иванова. Письмо Ивановой"]
    out = {r.doc_id: r.text for r in pii.replace_entities(table(spark, texts), b"k").where("doc_id IS NOT NULL").collect()}
    given, family = re.match(r"Mrs (\w+) (\w+) met", out[0]).groups()
    assert {given, family}.isdisjoint({"Jane", "Miller"})
    assert out[0].startswith(f"Mrs {given} {family} met us. {family} signed, Ms {family} paid; {given}'s car, the {family}s, {given.upper()} {family.upper()}, ")
    assert out[0].endswith("@example.com")
    hara, berg = re.fullmatch(rf"{family} Road. Frau Dr. {family}-(\w+) und Herr von (\w+), \2s Hut", out[1]).groups()
    assert "Hara" not in hara and berg != "Berg" and out[2] == texts[2]
    assert re.fullmatch(r"Госпожа (?!Анна)\w+ (?!Иванов)(\w+). Письмо \1", out[3])
    names = spark.range(300).select(F.lit("name_given_f").alias("kind"), F.concat(F.lit("x"), "id").alias("form"))
    assert pii.assign_surrogates(names, b"k").select("surrogate").distinct().count() == 300


def test_corpus_tokens_decode_to_the_text(spark, tmp_path, monkeypatch):
    ranks = [bytes([i]) for i in range(256)] + [b"am", b"er"]
    (tmp_path / "byte_bpe_multi_50k.tiktoken").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(ranks)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    texts = ["amber é\n", prose(1, 30), ""]
    rows = corpus_pipeline.tokenize(spark, table(spark, texts), "").where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}
    assert all(r.ids for r in rows if texts[r.doc_id])


def test_language_and_toxicity_learn_from_small_tables(spark):
    rows = [(i, prose(i, 30) if i % 2 else prose(i, 30)[::-1], "ab"[i % 2]) for i in range(40)]
    trees = language.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert [trees.predict(t)[0] for t in (prose(99, 20), prose(99, 20)[::-1], "12 34", "")] == ["b", "a", "und", "und"]
    texts = [prose(i, 20) + (" nasty" if i % 4 == 0 else "") for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), i % 2) for i in range(80)], "doc_id bigint, toxic int, other int")
    chain = toxicity.train(table(spark, texts), labels, {"other": F.col("other"), "toxic": F.col("toxic")})
    got = toxicity.score(table(spark, texts), chain).where("row.doc_id IS NOT NULL").select("row.doc_id", "toxic").collect()
    assert all((r.toxic > 0.5) == (r.doc_id % 4 == 0) for r in got)
    assert toxicity.train(table(spark, texts), labels.limit(0), {"toxic": F.col("toxic")}).links == {}


def test_code_lengths_match_a_plain_context_model(spark):
    rng = np.random.default_rng(3)
    texts = [(lang, "".join(rng.choice(list(letters), n))) for lang, letters in (("a", "abé "), ("b", "bcd ")) for n in (1, 40, 300)]
    trees = language.learn(spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)], "doc_id bigint, text string, lang string"))

    def bits(lang, text):
        counts = {}
        for data in (b"\0" * 4 + t.encode() for x, t in texts if x == lang):
            for i in range(4, len(data)):
                for k in range(5):
                    after = counts.setdefault(data[i - k:i], {})
                    after[data[i]] = after.get(data[i], 0) + 1

        def chance(context, byte):
            after = counts.get(context, {})
            total = sum(after.values()) + len(after)
            shorter = chance(context[1:], byte) if context else 1 / 256
            return after[byte] / total if byte in after else shorter * (len(after) / total if after else 1)

        data = b"\0" * 4 + text.encode()
        return -sum(np.log2(chance(data[i - 4:i], data[i])) for i in range(4, len(data)))

    for text in ("abé cad", "xyz", "d", "", texts[2][1], "b" * 50):
        assert trees.code_lengths(text) == pytest.approx([bits("a", text), bits("b", text)], rel=1e-5)


def test_toxicity_knows_unseen_forms_of_a_word_by_their_beginning():
    endings = "ness lier ful ing ish wise".split()
    texts = [prose(i, 20) + (f" nasty{endings[i // 4 % 5]}" if i % 4 == 0 else "") for i in range(80)]
    rows, truth = [toxicity.buckets_of(t, 1 << 20) for t in texts], np.arange(80) % 4 == 0
    chain = toxicity.Chain(1 << 20, {"toxic": toxicity.fit(rows, np.zeros((80, 0)), truth.astype(float), 1 << 20)})
    bad, good = chain.probabilities([prose(99, 20) + " nastywise", prose(98, 20)])[:, 0]
    assert bad > 0.5 > good


def test_near_duplicates_match_all_pairs(spark):
    texts = [prose(i // 3, 60) + " end" * (i % 3) for i in range(30)] + ["", "one"]
    docs = table(spark, texts).where("doc_id IS NOT NULL")
    marks = [simhash.fingerprint(t.encode(), 3) for t in texts]
    name = list(range(len(texts)))
    for _ in texts:
        name = [min(name[j] for j, b in enumerate(marks) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3) for a in marks]
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == dict(enumerate(name))


def test_close_fingerprints_in_full_buckets_are_all_paired(spark):
    rng = np.random.default_rng(3)
    marks = sorted({int(b) ^ sum(1 << int(x) for x in rng.choice(63, 2, replace=False)) for b in rng.integers(0, 1 << 62, 4) for _ in range(40)})
    got = simhash.linked_pairs(spark.createDataFrame([(m,) for m in marks], "fp bigint"), 3, bucket=8).collect()
    want = [(a, b) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 3]
    assert sorted(map(tuple, got)) == want


def test_component_rounds_broadcast_nothing(spark, capsys):
    graph._star(spark.range(1, 300).selectExpr("id AS b", "id - 1 AS a"), False).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprint_variants_are_not_broadcast(spark, capsys):
    distinct = spark.range(300).select(F.xxhash64("id").alias("fp"))
    simhash.linked_pairs(distinct).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("text", ["", "It's  10 o'clock \n\n déjà vu", "a" * 3000, " \t x ", "日本語 text 👍🏽", "a   b \n c.\nD,\n\ne\u00a0 f \u3000 g\n", "x--y (z)... 3.14 it's'd"])
def test_byte_bpe_equals_library_and_round_trips(text):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.Codec(ranks)
    ids, again = codec.encode([text.encode(), (text + "x").encode()])
    assert np.frombuffer(again, "<u4").tolist() == library.encode_ordinary(text + "x")
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text) and codec.decode(ids) == text.encode()


def test_token_files_read_back_what_was_encoded(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Amber birch, cedar!", "", "It's déjà-vu 1234 <|endoftext|>", prose(1, 500)]
    with open(path, encoding="utf-8") as file:
        files, by_rank = token_files.write_token_files(table(spark, texts).where("words = 'x'").dropDuplicates(), file.read(), 2)
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    for row in token_files.read_token_files(files, by_rank).orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_line_rules_remove_furniture_and_keep_prose(spark):
    good = prose(1, 30) + "\n" + " ".join(f"{a}{b}" for a in WORDS for b in WORDS)
    texts = [good + "\nHome | News | Sport | About", "short", "", good]
    rows = {r.doc_id: r for r in quality.clean_lines(table(spark, texts)).where("doc_id IS NOT NULL").collect()}
    talk = '"Really? You saw him there?" she cried. "Yes! Yes! In the garden!"'
    assert quality.failed_rule(talk, quality.LineRules()) is None and quality.failed_rule("## == ## {x} == ## <<>> ## ##", quality.LineRules()) == "punctuation"
    assert rows[0].clean_text == good and rows[0].kept and rows[3].kept and not rows[1].kept and rows[2].n_words == 0


def test_line_counts_match_a_plain_count(spark):
    rng = np.random.default_rng(5)
    parts = ["a", "b", "é", "&", "#x", " ", "\n", "\t", "\u00a0", "\n\n", " a b a b "]
    texts = ["".join(rng.choice(parts, int(n))) for n in rng.integers(0, 120, 60)]
    rows = {r.doc_id: r for r in quality.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        repeated = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(j, j + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == want
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (line_dedup.remove_repeated_lines(none), secrets.scan(none), decontaminate.clean(none, benchmark), pii.replace_entities(none, b"k"),
                   simhash.near_duplicates(none), quality.clean_lines(none), language.identify(none, language.learn(none.withColumn("lang", F.lit("x"))))):
        assert result.count() == 0
