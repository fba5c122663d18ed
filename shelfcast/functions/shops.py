"""Attributes derived from a shop's name: its city and its kind of outlet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered location rules: the first rule whose keyword occurs in the shop name
# (case-sensitive substring test) gives the label. Shopping-centre keywords are
# ТЦ, ТРК, ТРЦ, МТРЦ and ТК; online keywords are Онлайн and Интернет-магазин.
LOCATION_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("shop. center", ("ТЦ", "ТРК", "ТРЦ", "МТРЦ", "ТК")),
    ("Online", ("Онлайн", "Интернет-магазин")),
)
DEFAULT_LOCATION = "other"

# A word is a maximal run of characters that are neither Unicode white space
# nor the separators U+001C..U+001F (Python's str.split treats those as white
# space too). (?U) makes \s Unicode-aware, covering U+00A0 and U+0085.
_FIRST_WORD = r"(?U)[^\s\x{1c}-\x{1f}]+"


def shop_city(name: str | Column = "shop_name") -> Column:
    """First white-space separated word of the name, unnormalised.

    NULL for a NULL, empty or all-blank name.
    """
    c = F.col(name) if isinstance(name, str) else name
    word = F.regexp_substr(c, F.lit(_FIRST_WORD))
    return F.when(word != "", word)


def shop_location(
    name: str | Column = "shop_name",
    rules: Sequence[tuple[str, Sequence[str]]] = LOCATION_RULES,
    default: str = DEFAULT_LOCATION,
) -> Column:
    """Label of the first rule with a keyword contained in the name."""
    c = F.col(name) if isinstance(name, str) else name
    expr = None
    for label, keywords in rules:
        test = None
        for word in keywords:
            hit = c.contains(word)
            test = hit if test is None else (test | hit)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    if expr is None:
        return F.lit(default)
    # contains() on a NULL name is NULL, which falls through to the default.
    return expr.otherwise(default)
