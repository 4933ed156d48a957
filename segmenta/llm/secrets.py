"""Secret scan with multipart credential linking.

Patterns find spans in whole texts.  Assignments, access identifiers and long
hexadecimal strings count on their own.  Weak parts (random-looking strings,
account names, endpoints) are common in harmless text; an interval join within
a scope of nearby characters reports them only beside complementary parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.common import saved


@dataclass(frozen=True)
class Kind:
    """A span pattern; ``group`` of a match must have ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


STRONG = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
)
WEAK = (
    Kind("random", r"[A-Za-z0-9+/]{32,}"),
    Kind("account", r"""(?i:(user|username|login|client_id|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 2, 3),
    Kind("endpoint", r"""https?://[^\x20\x09-\x0D"'<>]+"""),
)
# What a part plays in a credential: an identifier, a secret or the place to use them.
ROLES = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identifier", "account": "identifier", "endpoint": "endpoint"}


MATCHES = "array<struct<kind:string,i:int,gap:int,size:int,holds:boolean>>"


def _matches(kind: Kind) -> Column:
    """Matches of one kind in order, each with the length of the text before it and of itself."""
    text, pattern = F.col("text"), F.lit(kind.pattern)
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    tested = F.transform(F.regexp_extract_all(text, pattern, F.lit(kind.group)), F.length)
    found = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("size"), tested.alias("tested")), lambda m, i: F.struct(
        F.lit(kind.name).alias("kind"), i.alias("i"), m["gap"].alias("gap"), m["size"].alias("size"), (m["tested"] >= kind.least).alias("holds")))
    return F.when(text.rlike(kind.pattern), found).otherwise(F.from_json(F.lit("[]"), MATCHES))


def _key() -> Column:
    """Identity of a document: its id and text, since ids may repeat."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc``, ``kind``, ``start`` and ``end`` (code points, end exclusive) of every span, strong or weak."""
    matches = F.concat(*map(_matches, STRONG + WEAK))
    found = docs.select(_key().alias("doc"), F.inline(matches)).where("size IS NOT NULL").repartition("doc").dropDuplicates(["doc", "kind", "i"])
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("doc", "kind").orderBy("i"))
    return found.withColumn("end", end).where("holds").select("doc", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def link_parts(spans: DataFrame, scope: int) -> DataFrame:
    """The weak spans that complete a credential within ``scope`` characters.

    A secret needs an identifier nearby, an identifier a secret, and an endpoint
    both.  A weak span that overlaps a strong one is the same finding and goes.
    Both sides of the join are cut into stretches of ``scope`` characters, and
    few spans fit into one, so the join grows with the number of spans.
    """
    weak = F.col("kind").isin([k.name for k in WEAK])
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("kind")]
    parts = spans.withColumn("role", role).withColumn("weak", weak)
    cells = F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))
    near = F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))
    a = parts.where("weak").withColumn("cell", F.explode(near)).alias("a")
    b = parts.withColumn("cell", F.explode(cells)).alias("b")
    pairs = a.join(b, F.expr(f"a.doc = b.doc AND a.cell = b.cell AND b.start <= a.end + {scope} AND a.start <= b.end + {scope}"))
    overlaps = F.expr("b.start < a.end AND a.start < b.end")
    return (
        pairs.groupBy("a.doc", "a.kind", "a.start", "a.end", "a.role")
        .agg(F.max(overlaps & ~F.col("b.weak")).alias("known"),
             F.max(~overlaps & (F.col("b.role") == "secret")).alias("secret"),
             F.max(~overlaps & (F.col("b.role") == "identifier")).alias("identifier"))
        .where("NOT known AND (secret OR role = 'secret') AND (identifier OR role = 'identifier')")
        .select("doc", "kind", "start", "end")
    )


def scan(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; in text order) of every document.

    Null and empty texts have no spans.  Each of several rows under one id is
    scanned by its own text.
    """
    spans = saved(find_spans(docs), "secret-spans")
    strong = spans.where(F.col("kind").isin([k.name for k in STRONG]))
    order = F.array_position(F.array(*[F.lit(k.name) for k in STRONG + WEAK]), F.col("kind"))
    by_doc = strong.unionByName(link_parts(spans, scope)).groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct("start", order.alias("rank"), "end", "kind"))).alias("found"))
    ordered = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return docs.select(_key().alias("doc")).join(by_doc, "doc", "left").select(
        "doc.doc_id", F.coalesce(ordered, F.from_json(F.lit("[]"), "array<struct<kind:string,start:bigint,end:bigint>>")).alias("spans"))
