"""Text rules that turn survey item labels into harmonized target names.

A label such as ``TRUST IN INSTITUTIONS: ARMY`` becomes the slug ``army``; an
ordered list of synonym rewrites then gives one institution one name across waves
(``written_press`` and ``press`` both end as ``press``). Rules are plain data, so
a study can pass its own lists.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boilerplate phrases deleted from trust item labels (lower case).
TRUST_PHRASES = ["trust in institutions", "trust institutions", "eu attitudes", "trust in", "rely on", "trust"]

# Ordered synonym rewrites (regular expression, replacement) applied to slugs.
TRUST_SYNONYMS = [
    ("nat_parliament|^parliament$", "national_parliament"),
    ("nat_government|^government$", "national_government"),
    ("regloc", "regional_local"),
    ("written_press", "press"),
    ("^justice$", "justice_legal_system"),
    ("religious_inst", "religious_institutions"),
    ("charitable_org", "charities"),
    ("polit_parties", "political_parties"),
    ("internet_websites", "internet"),
]


def _escape(phrase: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in phrase)


def phrase_pattern(phrases: Sequence[str]) -> str:
    """One alternation that deletes the longest listed phrase at each position.

    Java regular expressions take the first alternative that matches, so the
    phrases are tried longest first.
    """
    ordered = sorted(phrases, key=len, reverse=True)
    return "|".join(_escape(p) for p in ordered)


def slugify(label: str | Column, phrases: Sequence[str] = TRUST_PHRASES) -> Column:
    """Target slug of an item label.

    In order: lower-case; delete ``: / - &`` and leading white space; delete the
    boilerplate phrases; trim; halve double spaces once, left to right; spaces to
    ``_``; drop a question-number prefix such as ``qa12_3_``; drop ``the_`` and
    ``_(10pscale)``.
    """
    s = F.col(label) if isinstance(label, str) else label
    s = F.lower(s)
    s = F.regexp_replace(s, r"[:/&-]|^\s+", "")
    s = F.regexp_replace(s, phrase_pattern(phrases), "")
    s = F.regexp_replace(s, r"^\s+|\s+$", "")
    s = F.regexp_replace(s, "  ", " ")
    s = F.regexp_replace(s, " ", "_")
    s = F.regexp_replace(s, r"^[a-z]{1,2}[0-9]{1,2}_[0-9]_", "")
    return F.regexp_replace(s, r"the_|_\(10pscale\)", "")


def canonicalize(slug: str | Column, rules: Sequence[tuple[str, str]] = TRUST_SYNONYMS) -> Column:
    """Apply each synonym rule to every match in the previous rule's result."""
    s = F.col(slug) if isinstance(slug, str) else slug
    return reduce(lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1]), rules, s)
