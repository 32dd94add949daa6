"""Text clean-up and search-term matching."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve search terms of the posts search, in their canonical order.
SEARCH_TERMS = ("0x", ".eth", "ethereum", "bitcoin", "btc", "etherscan", "web3",
                "solana", "luna", "terra", "polygon", "nft")

# Characters that may not touch a term on either side.
WORD_CLASS = "A-Za-z0-9_"


def strip_non_ascii(col: Column) -> Column:
    """Delete every code point above U+007F (emoji, accents, CJK); nothing else changes."""
    return F.regexp_replace(col, r"[^\x00-\x7F]", "")


def ascii_lower(col: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _term_regex(term: str) -> str:
    # A term starting with a non-word character (".eth") carries its own left edge.
    left = "" if not term[0].isalnum() else f"(?<![{WORD_CLASS}])"
    return f"{left}{re.escape(term)}"


def terms_regex(terms: tuple[str, ...] = SEARCH_TERMS) -> str:
    """Java regex matching any term, ASCII case-insensitively, with no word character
    right after it nor right before it (terms that start with punctuation excepted).

    Terms that need a left edge share one look-behind, which keeps the scan cheap.
    Matches of different terms never overlap (a term's inner characters are all word
    characters), so one left-to-right scan finds every matching term."""
    ordered = sorted(terms, key=len, reverse=True)
    edged = [re.escape(t) for t in ordered if t[0].isalnum()]
    free = [re.escape(t) for t in ordered if not t[0].isalnum()]
    parts = []
    if edged:
        parts.append(f"(?<![{WORD_CLASS}])(?:{'|'.join(edged)})")
    parts.extend(free)
    return f"(?i)(?:{'|'.join(parts)})(?![{WORD_CLASS}])"


def mentions_any_term(text: Column, terms: tuple[str, ...] = SEARCH_TERMS) -> Column:
    """True when the text mentions at least one term; NULL text gives false."""
    return F.coalesce(text.rlike(terms_regex(terms)), F.lit(False))


def matched_terms(text: Column, terms: tuple[str, ...] = SEARCH_TERMS) -> Column:
    """The terms mentioned in the text, each once, in the order of ``terms``.
    NULL text gives an empty array. One regex scan per row collects the matches;
    ``array_intersect`` keeps the order of its first argument and drops repeats."""
    found = F.transform(F.regexp_extract_all(text, F.lit(terms_regex(terms)), 0), F.lower)
    in_order = F.array_intersect(F.array(*[F.lit(t) for t in terms]), found)
    return F.coalesce(in_order, F.array().cast("array<string>"))
