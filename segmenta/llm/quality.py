"""Line-first text cleaning.

Punctuation, navigation and boilerplate rules are evaluated on each line of a
whole text.  Failing lines are removed, and a document that loses too much of
its text is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from segmenta.llm.common import map_texts

# Phrases of licence headers, consent banners and page furniture.
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|released under the|public license|terms of (?:use|service)|privacy policy"
    r"|accept (?:all )?cookies|uses cookies|enable javascript|subscribe to our|sign up for our|click here|skip to content",
    re.IGNORECASE)
SEPARATORS = "|»›•·"
SYMBOLS = "#*$%&<>{}~^=_\\"
COUNTED_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document's verdict."""

    separator_share: float = 0.2  # navigation: separators per word, with at least 3 of them
    symbol_share: float = 0.05    # punctuation: symbols per visible character
    least_chars: int = 20         # shorter lines are not judged by their shares
    max_loss: float = 0.5         # share of a text's visible characters that may be removed
    min_words: int = 50           # shorter documents are rejected
    max_repeated: float = 0.5     # share of words in repeated three-word windows


def failed_rule(line: str, rules: LineRules) -> str | None:
    """Name of the first rule the line fails, or None."""
    words = line.split()
    chars = sum(map(len, words))
    separators = sum(map(line.count, SEPARATORS))
    if separators >= 3 and separators >= rules.separator_share * len(words):
        return "navigation"
    if chars >= rules.least_chars and sum(map(line.count, SYMBOLS)) > rules.symbol_share * chars:
        return "punctuation"
    return "boilerplate" if BOILERPLATE.search(line) else None


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: set = set()
    twice = {w for w in windows if w in seen or seen.add(w)}
    covered = end = 0
    for i, window in enumerate(windows):
        if window in twice:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: str, rules: LineRules) -> tuple:
    """The counts, verdicts and cleaned text of one document."""
    data = text.encode()
    words = data.split()
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    repeated = repeated_words(words)
    lines, kept, seen, duplicates, failed, lost = text.split("\n"), [], set(), 0, 0, 0
    for line in lines:
        if line.strip(" \t\v\f\r"):
            duplicates += line in seen
            seen.add(line)
            if failed_rule(line, rules):
                failed += 1
                lost += len(line) - sum(map(line.count, " \t\v\f\r"))
                continue
        kept.append(line)
    base_failed = len(words) < rules.min_words or repeated > rules.max_repeated * len(words)
    return (len(words), word_chars, sum(map(text.count, COUNTED_SYMBOLS)), duplicates, repeated, base_failed,
            not base_failed and lost <= rules.max_loss * word_chars, failed, "\n".join(kept))


COLUMNS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "base_failed boolean, kept boolean, n_failed_lines bigint, clean_text string")


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Counts, verdict and ``clean_text`` (the text without failing lines) per document.

    Null and empty texts have no words: all counts are 0 and the document is
    rejected.  Words are runs of anything but ASCII white space.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def rows(batch: list[str]) -> dict:
        return dict(zip(names, map(list, zip(*(measure(t, rules) for t in batch)))))

    return map_texts(docs, COLUMNS, rows)
