"""Document fingerprints as Merkle trees over sections and paragraphs.

A section ends at a blank line, a paragraph at a line break.  Long paragraphs are
cut into pieces where the text itself says so, after a blank that follows a
vowel or a punctuation mark, so that a word put in or taken out moves only the
cuts near it.  The first ``START`` characters of a text are cut finer, so that
short texts have branches too.  Every piece has a digest, every section a digest
of its pieces' digests, and the root digests the sections'.  Equal roots mean
equal texts; where roots differ, differing branches locate the edit.

Written as text, a fingerprint is the root, then for each section a dot, the
section's digest, a colon and its pieces parted by commas.  Branch digests are
shortened there, after the root was built from the full ones; each piece ends with
its length, by which it counts in a likeness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least and greatest length of a piece; the last one of a line may be shorter.
SHORTEST, LONGEST = 32, 96
#: Length of the start of a text that is cut finer, and of its pieces.
START, START_PIECE = 64, 4
#: Hexadecimal digits kept of a piece's and a section's digest, and those of a piece's length.
DIGITS, LENGTH_DIGITS = 12, 2

SECTION = r"(?:[^\n]++\n?+)++\n*+|\n++"
PIECE = (
    rf"[^\n]{{{SHORTEST},{LONGEST}}}?(?<=[\p{{P}}aeiouáéíóúäöü]\s)\n*+"
    rf"|[^\n]{{1,{LONGEST}}}+\n*+|\n++"
)
FIRST_PIECES = rf"(?<![\s\S]{{{START}}})[^\n]{{1,{START_PIECE}}}+\n*+|{PIECE}"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def _leaf(piece: Column) -> Column:
    """Full digest of a piece and its length (255 at most)."""
    size = F.lpad(F.lower(F.hex(F.least(F.length(piece), F.lit(255)))), LENGTH_DIGITS, "0")
    return F.concat(F.sha2(piece, 256), size)


def _written(sections: Column) -> Column:
    """The fingerprint of sections given as their leaves, joined by commas."""
    root = F.sha2(F.array_join(F.transform(sections, lambda s: F.sha2(s, 256)), ""), 256)
    cut = lambda s: F.regexp_replace(s, rf"([0-9a-f]{{{DIGITS}}})[0-9a-f]{{{64 - DIGITS}}}", "$1")
    branches = F.transform(sections, lambda s: F.concat(F.substring(F.sha2(s, 256), 1, DIGITS), F.lit(":"), cut(s)))
    return F.concat(root, F.lit("."), F.array_join(branches, "."))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text; null counts as empty."""
    sections = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SECTION), F.lit(0))
    pieces = lambda s, i: F.regexp_extract_all(s, F.when(i == 0, FIRST_PIECES).otherwise(PIECE), F.lit(0))
    return _once(F.transform(sections, lambda s, i: F.array_join(F.transform(pieces(s, i), _leaf), ",")), _written)


def _pieces(print_: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(print_, F.lit(rf"[:,]([0-9a-f]{{{DIGITS + LENGTH_DIGITS}}})"), F.lit(1)))


def _characters(pieces: Column) -> Column:
    size = lambda p: F.conv(F.substring(p, DIGITS + 1, LENGTH_DIGITS), 16, 10).cast("long")
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda total, p: total + size(p))


def likeness(a: Column, b: Column) -> Column:
    """Share of the text in distinct pieces that two fingerprints have in common, from 0 to 1 (equal texts)."""
    both = _characters(F.array_intersect(_pieces(a), _pieces(b)))
    total = _characters(_pieces(a)) + _characters(_pieces(b))
    return F.when(a == b, F.lit(1.0)).when(total == 0, F.lit(0.0)).otherwise(2.0 * both / total)


def edited_sections(before: Column, after: Column) -> Column:
    """Numbers, from 0, of the sections of ``after`` that ``before`` does not have, from the section digests alone."""
    digests = lambda x: F.regexp_extract_all(x, F.lit(rf"\.([0-9a-f]{{{DIGITS}}}):"), F.lit(1))
    old, new = digests(before), digests(after)
    changed = F.transform(new, lambda d, i: F.when(~F.array_contains(old, d), i))
    return F.when(before == after, F.array().cast("array<int>")).otherwise(F.filter(changed, lambda i: i.isNotNull()))


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_chars`` (code points) and ``fingerprint``, one row per input row.

    Repeated rows stay, each with the same fingerprint; an empty table gives
    an empty one, and other columns are ignored.
    """
    return docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"),
        fingerprint(F.col(text)).alias("fingerprint"),
    )
