"""Text normalisers, as Column -> Column expressions that stay inside whole-stage codegen.

Several normalisers exist on purpose: each lookup of the warehouse compares text in its own
way, and merging them would change which rows join.

* ``collapse_whitespace`` -- trim and collapse Unicode white space; case and accents kept.
* ``strip_accents``       -- NFKD decomposition without combining marks.
* ``city_key``            -- ledger city key: white space, upper case, accents stripped.
* ``dimension_key``       -- account dimension key: white space and upper case, accents kept.
* ``clean_text``          -- comparable names: ASCII letters, digits and single spaces.
* ``strip_float_suffix``  -- undo the ``.0`` a spreadsheet float leaves on text.
* ``value_alias``         -- whole-value replacements from a mapping.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class equal to Python's str.isspace(): Unicode White_Space plus the four
# information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# All code points beyond ASCII but surrogates and Hangul syllables, which hold no accents.
_DECOMPOSED: tuple[range, ...] = (
    range(0x80, 0xAC00), range(0xD7A4, 0xD800), range(0xE000, 0x110000))


def _nfkd_base(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))


def _ranges_class(code_points: list[int]) -> str:
    parts, start, prev = [], None, None
    for cp in code_points:
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            parts.append((start, prev))
            start = prev = cp
    if start is not None:
        parts.append((start, prev))
    body = "".join(f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in parts)
    return f"[{body}]"


@lru_cache(maxsize=1)
def _accent_tables() -> tuple[str, str, str, tuple[tuple[str, str], ...], str]:
    """Tables derived from ``unicodedata`` at import time (the rule, not a transcription)."""
    single_src, single_dst, deleted, multi = [], [], [], []
    for block in _DECOMPOSED:
        for cp in block:
            ch = chr(cp)
            base = _nfkd_base(ch)
            if base == ch:
                continue
            if len(base) == 1:
                single_src.append(ch)
                single_dst.append(base)
            elif not base:
                deleted.append(ch)
            else:
                multi.append((ch, base))
    combining = [cp for block in _DECOMPOSED for cp in block if unicodedata.combining(chr(cp))]
    return ("".join(single_src) + "".join(deleted), "".join(single_dst),
            _ranges_class([ord(c) for c, _ in multi]), tuple(multi), _ranges_class(combining))


def collapse_whitespace(c: Column, null_as_empty: bool = True) -> Column:
    """Trim and collapse every run of Unicode white space to one space."""
    src = F.coalesce(c, F.lit("")) if null_as_empty else c
    return F.trim(F.regexp_replace(src, WHITESPACE_RUN, " "))


def strip_accents(c: Column, null_as_empty: bool = True) -> Column:
    """NFKD decomposition with combining marks removed, computed natively.

    Precomposed letters map through one ``translate`` table generated from ``unicodedata``.
    Text that is still not ASCII afterwards -- rare in practice -- also has the few
    compatibility characters with several letters expanded (ligatures such as ``ﬁ``,
    fractions such as ``½``) through a small constant map, and its combining marks deleted.
    Hangul syllables stay whole; they hold no accents.
    """
    matching, replace, multi_class, multi, combining_class = _accent_tables()
    src = F.coalesce(c, F.lit("")) if null_as_empty else c
    out = F.translate(src, matching, replace)
    pairs = []
    for ch, base in multi:
        pairs.extend([F.lit(ch), F.lit(base)])
    expansions = F.create_map(*pairs)
    expanded = F.when(out.rlike(multi_class), F.array_join(F.transform(
        F.split(out, ""), lambda ch: F.coalesce(expansions[ch], ch)), "")).otherwise(out)
    slow = F.regexp_replace(expanded, combining_class, "")
    return F.when(out.rlike(r"[^\x00-\x7F]"), slow).otherwise(out)


def city_key(c: Column) -> Column:
    """Ledger city key: collapse white space, upper-case, strip accents, trim."""
    return F.trim(strip_accents(F.upper(collapse_whitespace(c))))


def dimension_key(c: Column) -> Column:
    """Account dimension key: upper-case of the white-space-collapsed text, accents kept."""
    return F.upper(collapse_whitespace(c))


def clean_text(c: Column) -> Column:
    """Comparable name: accents stripped, only ASCII letters, digits and white space kept,
    white space collapsed and trimmed, upper-cased. Null stays null."""
    stripped = strip_accents(c, null_as_empty=False)
    kept = F.regexp_replace(stripped, r"(?U)[^A-Za-z0-9\s\x1c-\x1f]", "")
    return F.when(c.isNotNull(), F.upper(collapse_whitespace(kept, null_as_empty=False)))


def strip_float_suffix(c: Column) -> Column:
    """Null becomes '' and exactly one trailing '.0' is removed ('v1.0' -> 'v1')."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"\.0\z", "")


def value_alias(c: Column, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    if not mapping:
        return c
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def contains_any_ci(c: Column, patterns) -> Column:
    """True when the text (null as '') contains any pattern, ignoring case."""
    text = F.upper(F.coalesce(c, F.lit("")))
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.contains(text, F.lit(p.upper()))
    return cond
