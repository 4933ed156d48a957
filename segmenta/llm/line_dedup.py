"""Removal of repeated line runs with a suffix array over line ids.

Lines become ids and every position of the corpus starts a suffix.  Prefix
doubling ranks the suffixes by their first 1, 2, 4, ... lines: each round sorts
the distinct pairs of neighbouring ranks over range partitions.  Suffixes that
share a run form one interval of that order, named by the ranks at both ends of
the run.  The first copy in an interval stays and later ones are deleted.

A run counts once it has ``min_words`` words.  The shortest such runs from each
line onwards and backwards together cover every longer repeated run, so
doubling can stop at their length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.common import saved

SPACE = r"[\x20\x09-\x0D]+"


def _key(text: str = "text"):
    """Identity of a document: its id and text, since ids may repeat."""
    return F.struct("doc_id", F.xxhash64(text).alias("text_hash"))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: ids, its number ``line``, and its place ``n`` among such lines."""
    line = F.regexp_replace("col", rf"^{SPACE}|{SPACE}$", "")
    lines = (
        docs.where(F.col("text").isNotNull()).select(_key().alias("doc"), F.posexplode(F.split("text", "\n")))
        .select("doc", F.col("pos").alias("line"), line.alias("col")).where("col <> ''")
        .select("doc", "line", F.xxhash64("col").alias("id"), F.crc32("col").alias("id2"),
                F.size(F.split("col", SPACE)).cast("long").alias("words"))
        .repartition("doc").dropDuplicates(["doc", "line"])
    )
    so_far = Window.partitionBy("doc").orderBy("line")
    return lines.withColumn("n", F.row_number().over(so_far)).withColumn("stop", F.sum("words").over(so_far))


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``doc``, ``n``, ``length``: from each line onwards and backwards, the fewest lines with ``min_words`` words."""
    enough = Window.unboundedPreceding, -min_words
    back = Window.partitionBy("doc").orderBy("stop").rangeBetween(*enough)
    ahead = Window.partitionBy("doc").orderBy(F.desc("start")).rangeBetween(*enough)
    ends = lines.withColumn("start", F.col("stop") - F.col("words")).select(
        "doc", "n", "start", "stop",
        F.coalesce(F.max("n").over(back) + 1, F.when(F.col("stop") >= min_words, F.lit(1))).alias("first"),
        F.min("n").over(ahead).alias("next"), F.max("n").over(Window.partitionBy("doc")).alias("last"),
        F.max("stop").over(Window.partitionBy("doc")).alias("total"))
    until = F.coalesce("next", F.when(F.col("total") - F.col("start") >= min_words, F.col("last") + 1))
    runs = F.array(F.struct("n", (until - F.col("n")).alias("length")),
                   F.struct(F.col("first").alias("n"), (F.col("n") + 1 - F.col("first")).alias("length")))
    return ends.select("doc", F.inline(runs)).where("length > 0").distinct()


def _ranked(rows: DataFrame, first: str, second: str) -> DataFrame:
    """``doc``, ``n`` and the ``rank`` of its pair of columns; pairs found once are in no repeated run and go."""
    pairs = rows.groupBy(first, second).count().where("count > 1").select(first, second)
    order = pairs.repartitionByRange(first, second).sortWithinPartitions(first, second)
    # Ids grow with the partition and the row in it, so they follow the global order.
    ranks = saved(order.withColumn("new_rank", F.monotonically_increasing_id()), "line-ranks")
    return saved(rows.join(ranks, [first, second]).select("doc", "n", F.col("new_rank").alias("rank")), "line-suffixes")


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc`` and ``lines``: numbers of the lines in later copies of runs of at least ``min_words`` words."""
    lines = saved(_lines(docs), "lines")
    runs = saved(_shortest_runs(lines, min_words).withColumn("level", F.length(F.bin("length")) - 1), "line-runs")
    deepest = runs.agg(F.max("level")).first()[0] or 0
    levels = [_ranked(lines, "id", "id2")]
    for level in range(deepest):
        ahead = Window.partitionBy("doc").orderBy("n").rangeBetween(1 << level, 1 << level)
        pairs = levels[-1].withColumn("follows", F.first("rank").over(ahead)).where("follows IS NOT NULL")
        levels.append(_ranked(pairs, "rank", "follows"))
    ranks = reduce(DataFrame.unionByName, [r.withColumn("level", F.lit(i)) for i, r in enumerate(levels)])
    ends = ranks.select("doc", F.col("n").alias("tail"), F.col("rank").alias("tail_rank"), "level")
    placed = saved(
        runs.withColumn("tail", F.expr("n + length - shiftleft(1, level)"))
        .join(ranks, ["doc", "n", "level"]).join(ends, ["doc", "tail", "level"])
        .select("doc", "n", "length", "rank", "tail_rank"), "line-intervals")
    interval = ["length", "rank", "tail_rank"]
    copies = placed.groupBy(interval).agg(F.min(F.struct("doc", "n")).alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    later = placed.join(copies, interval).where(F.struct("doc", "n") > F.col("kept"))
    covered = later.select("doc", F.explode(F.expr("sequence(n, n + length - 1)")).alias("n")).distinct()
    return covered.join(lines.select("doc", "n", "line"), ["doc", "n"]).groupBy("doc").agg(F.collect_list("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without later copies of repeated line runs; ``removed_lines`` counts them.

    Lines are compared without surrounding white space, and lines without words
    neither break a run nor are removed.  The copy with the smallest ``doc_id``
    (null first) stays.  Every row stays, with an empty text if all of it is a
    copy; null texts stay null.  Rows equal in id and text count as one document.
    """
    found = repeated_lines(docs, min_words).select(F.col("doc").alias("_doc"), F.col("lines").alias("_lines"))
    rows = docs.select(F.struct("*").alias("_row"), _key().alias("_doc")).join(found, "_doc", "left")
    kept = F.expr("""array_join(transform(array_except(sequence(0, size(split(_row.text, '\n')) - 1), _lines),
                     i -> split(_row.text, '\n')[i]), '\n')""")
    text = F.when(F.col("_lines").isNull(), F.col("_row.text")).otherwise(kept)
    columns = [text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return rows.select(*columns, F.coalesce(F.size("_lines"), F.lit(0)).alias("removed_lines"))
