"""Line-first cleaning: drop bad lines, then reject documents that lose too much text."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgernest.llm.memory import Memory

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# Punctuation and symbols, but not the vowel signs of scripts that write them as marks of their own.
MARKS = regex.compile(r"(?!_)[\p{P}\p{S}]")
SEPARATORS = re.compile(r"[|>»›•·]")
# Phrases of page furniture, in lower case.
BOILERPLATE = re.compile(
    r"\b(?:accept cookies|all rights reserved|click here|cookie policy|enable javascript|log in|lorem ipsum|"
    r"powered by|privacy policy|read more|share on|sign in|sign up|skip to content|subscribe to|terms of (?:service|use))\b"
)
# A document loses too much when more than this share of its characters is in removed lines.
MOST_LOST = 0.3
FEWEST_WORDS = 50

MEASURES = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,"
    " base_failed: boolean, lost_chars: long, kept: boolean>"
)


def line_fails(line: str) -> bool:
    """Whether a line is noise rather than prose.

    It fails on punctuation with a mark or more per word, on navigation with a
    separator for every three words or fewer, and as boilerplate when it is
    short and holds a phrase of page furniture.
    """
    words = len(line.split())
    if words == 0:
        return False
    if words >= 3 and len(MARKS.findall(line)) >= words:
        return True
    if words >= 3 and 3 * len(SEPARATORS.findall(line)) >= words:
        return True
    return words <= 12 and BOILERPLATE.search(line.lower()) is not None


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    count, covered = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            count += at + 3 - max(at, covered)
            covered = at + 3
    return count


def measure(text: str) -> dict[str, int | bool]:
    """A document's counts and verdicts; see :func:`quality`."""
    words = text.encode().split()
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(BLANKS)]
    n_repeat_words = repeated_words(words)
    failed = len(words) < FEWEST_WORDS or 100 * n_repeat_words > 50 * len(words)
    seen: set[str] = set()
    lost = 0
    for line in filled:
        if line in seen or line_fails(line):
            lost += len(line)
        seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, BLANKS)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(filled) - len(seen),
        "n_repeat_words": n_repeat_words,
        "base_failed": failed,
        "lost_chars": lost,
        "kept": not failed and lost <= MOST_LOST * len(text),
    }


def quality(text: Column) -> Column:
    """Struct of a document's counts, ``base_failed``, ``lost_chars`` and the verdict ``kept``.

    Lines that fail a rule or repeat an earlier line are removed first;
    ``kept`` asks that little text is lost and that the document is neither
    short nor mostly repeated phrases. A null or empty text has no words and
    is not kept.
    """

    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        Memory.forget()  # these rules remember nothing, so that is of earlier jobs
        rows = [measure(x.as_py()) for x in texts]
        kinds = {name: pa.bool_() if name in ("base_failed", "kept") else pa.int64() for name in measure("")}
        return pa.StructArray.from_arrays([pa.array([r[n] for r in rows], k) for n, k in kinds.items()], list(kinds))

    return measured.asNondeterministic()(F.coalesce(text, F.lit("")))


def clean_text(text: Column) -> Column:
    """``text`` without its failing and repeated lines; null stays null."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        Memory.forget()
        return pa.array((good_lines(x.as_py()) if x.is_valid else None for x in texts), pa.string())

    return cleaned.asNondeterministic()(text)


def clean_if_kept(text: Column) -> Column:
    """:func:`clean_text` of texts that :func:`quality` keeps, null for all others; one Python worker does both."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        Memory.forget()
        values = (x.as_py() or "" for x in texts)
        return pa.array((good_lines(x) if measure(x)["kept"] else None for x in values), pa.string())

    return cleaned.asNondeterministic()(text)


def good_lines(text: str) -> str:
    """The lines of ``text`` that pass, blank ones included, each filled line once."""
    seen: set[str] = set()
    good = []
    for line in text.split("\n"):
        if not line.strip(BLANKS) or not (line in seen or line_fails(line)):
            good.append(line)
        seen.add(line)
    return "\n".join(good)
