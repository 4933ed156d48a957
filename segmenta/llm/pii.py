"""Replacement of personal data by keyed surrogates.

Detected entities get surrogates of the same type: names keep gender and
script, numbers keep their grouping.  A title introduces a person; every other
mention in the document, by family name, given name or both, is replaced too.
Given and family names have surrogates of their own, so that all mentions agree.
A surrogate depends on a secret key and on the entity alone, so one entity reads
the same in all documents.  Collisions between entities, or with an entity that
really occurs, are found by grouping all surrogates and drawn again until none
is left.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from bisect import bisect_right

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.common import saved

TITLES = {"f": "Mrs|Ms|Miss|Madame|Mme|Frau|Señora|Sra|Dona|Госпожа", "m": "Mr|Monsieur|Herr|Señor|Sr|Senhor|Господин"}
ANY_TITLE = "|".join(TITLES.values())
NAME_WORD = r"(?<![\p{L}\p{M}\p{N}_])\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]+"
# Initials and particles may stand before any word of a name; they stay as they are.
BEFORE_WORD = r"(?:\p{Lu}\. ?|(?:von|van|vom|zu|zur|der|den|de|del|della|di|da|do|dos|das|du|la|las|los|le|y|af|bin|ibn) |d['’]|al-|el-)*"
FULL_NAME = rf"{BEFORE_WORD}{NAME_WORD}(?:[ -]{BEFORE_WORD}(?!(?:{ANY_TITLE})\b){NAME_WORD}){{0,3}}"
ENTITIES = regex.compile(
    r"(?P<email>[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?<![\d.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\d)"
    r"|(?<![\w+])(?P<card>\d(?:[ -]?\d){12,18})(?!\d)"
    r"|(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)"
    + "".join(rf"|\b(?:{titles})\.? (?:(?:Dr|Prof|Professor|Doktor)\.? )*(?P<name_{g}>{FULL_NAME})" for g, titles in TITLES.items()))
WORDS = regex.compile(NAME_WORD)
TITLE_STARTS = re.compile(rf"\b(?:{ANY_TITLE})\b")
NUMBER_STARTS = re.compile(r"[+(\d](?:(?<=\d)\d*)?")
MAILBOX = regex.compile(r"(?r)[\w.+-]+")
CYRILLIC_ENDING = re.compile("(?<=...)(?:ыми|ого|ому|ами|ой|ою|ей|ем|ом|ым|ых|их|ий|ый|[аяуюеиыйьо])$")

GIVEN = {
    ("f", "latin"): "Anna Clara Elena Emma Julia Laura Maria Nora Sofia Vera".split(),
    ("m", "latin"): "Adrian Bruno Daniel David Felix Hugo Leon Martin Oscar Paul".split(),
    ("f", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга София Юлия".split(),
    ("m", "cyrillic"): "Антон Борис Виктор Денис Иван Кирилл Олег Павел Роман Юрий".split(),
}
SYLLABLES = {"latin": "ba da fe ga ka la me ni no ra ri sa so ta to va".split(), "cyrillic": "ба да ве га ка ла ме ни но ра ри са со та то ва".split()}


def _starts(text: str) -> list[int]:
    """Where entities can start, in order; trying only these is much faster than trying every character."""
    starts = [m.start() for m in NUMBER_STARTS.finditer(text)]
    if any(title in text for title in ANY_TITLE.split("|")):
        starts += [m.start() for m in TITLE_STARTS.finditer(text)]
    at = text.find("@")
    while at >= 0:
        mailbox = MAILBOX.match(text, 0, at)
        if mailbox:
            starts.append(mailbox.start())
        at = text.find("@", at + 1)
    return sorted(starts)


def entities(text: str) -> list[tuple[str, str, int, int]]:
    """``(kind, canonical form, start, end)`` of each entity; spellings of one number share a form."""
    found, titled, at = [], [], 0
    for start in _starts(text):
        match = ENTITIES.match(text, max(start, at))
        if not match:
            continue
        kind, value = match.lastgroup, match[match.lastgroup]
        at = match.end()
        if kind.startswith("name"):
            titled.append((kind[-1], *match.span(kind)))
            continue
        form = "".join(filter(str.isdigit, value)) if kind in ("card", "phone") else value.lower() if kind == "email" else value
        found.append((kind, form, *match.span(kind)))
    return sorted(found + _mentions(text, titled, found), key=lambda e: e[2]) if titled else found


def _mentions(text: str, titled: list[tuple[str, int, int]], others: list[tuple]) -> list[tuple[str, str, int, int]]:
    """Each given and family name of the ``titled`` people, wherever it stands outside ``others``."""
    given, family, placed, single = {}, set(), {}, []
    for gender, start, end in titled:
        last = text.rfind(" ", start, end) + 1
        words = list(WORDS.finditer(text, start, end))
        full = words[0].start() < last
        for word in words:
            form = word[0].lower()
            if word.start() < last:
                given.setdefault(form, f"name_given_{gender}")
                placed[word.start()] = f"name_given_{gender}"
            elif full:
                family.add(form)
                placed[word.start()] = "name_family"
            else:
                single.append(form)
    # 'Miss Jane' is the given name if the document also has 'Miss Jane Miller'.
    family.update(form for form in single if form not in given)
    stems = {CYRILLIC_ENDING.sub("", form): form for form in [*given, *family] if regex.search(r"\p{Cyrillic}", form)}

    def known(word: str) -> tuple[str | None, int]:
        """Form of the name and how much of ``word`` it takes: a plural or genitive s stays, Cyrillic case endings go."""
        form = word.lower()
        for ending in ("", "s", "es"):
            name = form.removesuffix(ending)
            if form.endswith(ending) and (name in given or name in family):
                return name, len(word) - len(ending)
        return stems.get(CYRILLIC_ENDING.sub("", form)), len(word)

    found, starts = [], [e[2] for e in others]
    for word in WORDS.finditer(text):
        form, size = known(word[0])
        before = bisect_right(starts, word.start()) - 1
        if form is None or before >= 0 and word.start() < others[before][3]:
            continue
        kind = placed.get(word.start())
        if kind is None:
            following = WORDS.match(text, word.end() + 1) if form in given and form in family else None
            is_given = form in given and (form not in family or following is not None and known(following[0])[0] in family)
            kind = given[form] if is_given else "name_family"
        found.append((kind, form, word.start(), word.start() + size))
    return found


def surrogate(kind: str, form: str, attempt: int, key: bytes) -> str:
    """Canonical form of the replacement; later attempts draw anew, and every eighth adds room."""
    drawn = int.from_bytes(hmac.digest(key, f"{kind}\0{form}\0{attempt}".encode(), hashlib.sha512), "big")

    def pick(options):
        nonlocal drawn
        drawn, at = divmod(drawn, len(options))
        return options[at]

    room = attempt // 8
    if kind == "ip":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    if kind == "email":
        return "".join(pick(SYLLABLES["latin"]) for _ in range(5 + room)) + f"{pick(range(100))}@example.com"
    if kind in ("card", "phone"):
        return pick("123456789") + "".join(pick("0123456789") for _ in form[1:]) + "".join(pick("0123456789") for _ in range(room))
    script = "cyrillic" if regex.search(r"\p{Cyrillic}", form) else "latin"
    if kind == "name_family":
        return "".join(pick(SYLLABLES[script]) for _ in range(4 + room))
    # There are few given names, so each new attempt makes them longer.
    return pick(GIVEN[kind[-1], script]).lower() + "".join(pick(SYLLABLES[script]) for _ in range(attempt))


def written_like(kind: str, original: str, form: str) -> str:
    """``form`` with the capitals of a name, or the punctuation and spacing of a number, as originally spelled."""
    if kind.startswith("name"):
        return form.upper() if original.isupper() else form.capitalize()
    if kind not in ("card", "phone"):
        return form
    digits = iter(form)
    return "".join(next(digits, "") if c.isdigit() else c for c in original) + "".join(digits)


def assign_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``form`` and a ``surrogate`` that no other entity has and that is no entity itself."""

    @F.pandas_udf("string")
    def draw(kind: pd.Series, form: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(*x, key) for x in zip(kind, form, attempt)], dtype=object)

    # Given and family names look alike, so all names count as one type here.
    entity_type = F.substring_index("kind", "_", 1).alias("type")
    drawn = saved(found.select("kind", "form").distinct().withColumn("attempt", F.lit(0)).withColumn("surrogate", draw("kind", "form", "attempt")), "surrogates")
    real = drawn.select(entity_type, F.col("form").alias("surrogate")).distinct().withColumn("real", F.lit(True))
    while True:
        owner = drawn.groupBy(entity_type, "surrogate").agg(F.min(F.struct(-F.col("attempt"), "form", "kind")).alias("first"), F.count("*").alias("n"))
        taken = owner.join(real, ["type", "surrogate"], "left").where("n > 1 OR real")
        if taken.isEmpty():
            return drawn.drop("attempt")
        other = (F.col("first.form") != F.col("form")) | (F.col("first.kind") != F.col("kind"))
        again = F.col("n").isNotNull() & (F.coalesce("real", F.lit(False)) | other)
        attempt = F.col("attempt") + again.cast("int")
        drawn = saved(drawn.withColumn("type", entity_type).join(taken, ["type", "surrogate"], "left").select(
            "kind", "form", attempt.alias("attempt"), F.when(again, draw("kind", "form", attempt)).otherwise(F.col("surrogate")).alias("surrogate")), "surrogates")


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_entities``, the number of replacements.

    Null texts stay null; texts without entities stay as they are.  Equal
    texts get equal replacements.
    """

    @F.pandas_udf("array<struct<kind:string,form:string,start:int,end:int>>")
    def detect(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "form", "start", "end"), e)) for e in entities(t or "")])

    @F.pandas_udf("string")
    def rewrite(texts: pd.Series, changes: pd.Series) -> pd.Series:
        return pd.Series([_rewritten(t, c) for t, c in zip(texts, changes)], dtype=object)

    text_key = F.struct(F.xxhash64("text"), F.crc32("text"), F.length("text"))
    found = docs.select(text_key.alias("text_key"), F.inline(detect("text")))
    found = saved(found.distinct(), "entities")
    changes = found.join(assign_surrogates(found, key), ["kind", "form"]).groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "kind", "surrogate"))).alias("_changes"))
    rows = docs.select(F.struct("*").alias("_row"), text_key.alias("text_key")).join(changes, "text_key", "left")
    text = F.when(F.col("_changes").isNull(), F.col("_row.text")).otherwise(rewrite("_row.text", "_changes"))
    columns = [text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_entities"]
    return rows.select(*columns, F.coalesce(F.size("_changes"), F.lit(0)).alias("n_entities"))


def _rewritten(text: str | None, changes) -> str | None:
    if text is None or changes is None:
        return text
    out, at = [], 0
    for change in changes:
        original = text[change["start"]:change["end"]]
        out += [text[at:change["start"]], written_like(change["kind"], original, change["surrogate"])]
        at = change["end"]
    return "".join(out) + text[at:]
