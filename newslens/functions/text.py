"""Keyword normalisation: the form topics and relations are matched on.

``norm(s)`` applies, in order: full Unicode lower-casing; NFKD decomposition;
deletion of every non-ASCII character; replacement of each character other
than ``a-z``, ``0-9`` and ASCII white space by a space; collapse of each
white-space run to one space; trimming.

Spark has no NFKD function, so the column form folds characters with tables
generated once per process from Python's ``unicodedata``:

* a one-to-one table for characters whose decomposition keeps exactly one
  ASCII character (``á`` -> ``a``), applied with ``translate``;
* an expansion table for characters that keep several (``ﬁ`` -> ``fi``,
  ``½`` -> ``12``), applied per character only to strings that hold one.

Pure-ASCII strings skip both tables, and no step scans a large character
class, which keeps the expression cheap enough to run once per mention.
"""

from __future__ import annotations

import functools
import re
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASCII_SPACE = " \t\n\r\x0b\x0c"
_NOT_KEPT = re.compile(r"[^a-z0-9 \t\n\r\x0b\x0c]")
_SPACE_RUN = re.compile(r"[ \t\n\r\x0b\x0c]+")


def normalize_text(value: str | None) -> str | None:
    """Python form of ``norm``, used for parameters such as a typed query."""
    if value is None:
        return None
    lowered = value.lower()
    decomposed = unicodedata.normalize("NFKD", lowered)
    ascii_only = decomposed.encode("ascii", "ignore").decode("ascii")
    spaced = _NOT_KEPT.sub(" ", ascii_only)
    collapsed = _SPACE_RUN.sub(" ", spaced)
    return collapsed.strip(_ASCII_SPACE)


@functools.lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, dict[str, str]]:
    """(from, to) strings for ``translate`` and the expansion map.

    Built from the rule "keep the ASCII part of the character's NFKD form"
    over every non-ASCII code point, so no table is written out by hand.
    """
    one_from: list[str] = []
    one_to: list[str] = []
    expansions: dict[str, str] = {}
    for code in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= code <= 0xDFFF:
            continue
        char = chr(code)
        decomposed = unicodedata.normalize("NFKD", char)
        if decomposed == char:
            continue
        kept = decomposed.encode("ascii", "ignore").decode("ascii")
        if not kept:
            continue
        if len(kept) == 1:
            one_from.append(char)
            one_to.append(kept)
        else:
            expansions[char] = kept
    return "".join(one_from), "".join(one_to), expansions


def _has_expansion(translated: Column) -> Column:
    # Deleting the expansion characters with translate (a hash lookup per
    # character) and comparing lengths finds strings that hold one; a regex
    # class of several hundred characters would be scanned linearly instead.
    return F.length(F.translate(translated, "".join(fold_tables()[2]), "")) != F.length(translated)


def _expanded(translated: Column) -> Column:
    expansion_map = F.create_map(*[F.lit(x) for kv in fold_tables()[2].items() for x in kv])
    return F.when(
        _has_expansion(translated),
        F.array_join(
            F.transform(
                F.split(translated, ""),
                lambda ch: F.coalesce(F.try_element_at(expansion_map, ch), ch),
            ),
            "",
        ),
    ).otherwise(translated)


def normalize_col(col: Column | str) -> Column:
    """Column form of ``norm``; agrees with ``normalize_text`` on every string."""
    column = F.col(col) if isinstance(col, str) else col
    one_from, one_to, _ = fold_tables()
    lowered = F.lower(column)
    expanded = _expanded(F.translate(lowered, one_from, one_to))
    folded = F.when(F.octet_length(lowered) == F.length(lowered), lowered).otherwise(
        F.regexp_replace(expanded, r"[^\x00-\x7F]", "")
    )
    spaced = F.regexp_replace(folded, r"[^a-z0-9 \t\n\r\x0B\f]", " ")
    collapsed = F.regexp_replace(spaced, r"[ \t\n\r\x0B\f]+", " ")
    return F.trim(collapsed)


def with_normal_forms(df: DataFrame, strings: str, name: str) -> DataFrame:
    """Add ``name``: the ``norm`` of each string of the array column ``strings``, which holds no nulls.

    The strings of a row are folded together, as lines of one text, which takes
    a fraction of the time of folding each. An empty array gives one empty string.
    """
    one_from, one_to, _ = fold_tables()
    # A line break inside a string counts as a space, as any white space does.
    lines = F.array_join(F.transform(strings, lambda s: F.replace(s, F.lit("\n"), F.lit(" "))), "\n")
    # A step of its own, so that it is worked out once however often the next one names it.
    translated = df.withColumn(name, F.translate(F.lower(lines), one_from, one_to))
    expanded = F.when(
        _has_expansion(F.col(name)), F.array_join(F.transform(F.split(name, "\n"), _expanded), "\n")
    ).otherwise(F.col(name))
    folded = F.when(F.octet_length(name) == F.length(name), F.col(name)).otherwise(
        F.regexp_replace(expanded, r"[^\x00-\x7F]+", "")
    )
    spaced = F.regexp_replace(folded, r"[^a-z0-9\n]+", " ")
    return translated.withColumn(name, F.transform(F.split(spaced, "\n"), lambda s: F.trim(s)))


# DuckDB stand-in for norm over the corpus vocabulary: strip_accents covers
# the decompositions that occur in keyword spellings (accents and cedillas).
# It does not expand ligatures or fractions, so it is only used to check
# columns of corpus text, never the hand-written normaliser cases.
NORM_SQL = (
    "trim(regexp_replace(regexp_replace(regexp_replace(strip_accents(lower({x})), "
    "'[^\\x00-\\x7F]', '', 'g'), '[^a-z0-9 \\t\\n\\r\\x0B\\f]', ' ', 'g'), "
    "'[ \\t\\n\\r\\x0B\\f]+', ' ', 'g'))"
)


def norm_sql(expr: str) -> str:
    """The DuckDB normalising expression applied to ``expr``."""
    return NORM_SQL.format(x=expr)


def sql_literal(value: str | None) -> str:
    """A SQL string literal (or NULL) for ``value``."""
    if value is None:
        return "NULL"
    return "'" + value.replace("'", "''") + "'"


def is_normal_form(col: Column | str) -> Column:
    """True when a non-empty string equals its own ``norm``.

    ``norm`` only ever yields lower-case ASCII letters and digits in words
    joined by single spaces, and every such string is left unchanged by it,
    so the test is one anchored pattern instead of a full normalisation.
    """
    column = F.col(col) if isinstance(col, str) else col
    return column.rlike("^[a-z0-9]+( [a-z0-9]+)*\\z")
