"""Text rules over event records: crowd size, actor categories, keyword flags, number parsing."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_LATIN = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_LATIN = "abcdefghijklmnopqrstuvwxyz"

# Numeric actor codes of the event source and the category each stands for.
ACTOR_CATEGORIES = {
    1: "state_forces",
    2: "state_forces",
    3: "political_militia",
    4: "identity_militia",
    5: "rioters",
    6: "protesters",
    7: "civilians",
    8: "external_other_forces",
}

# Words of the crowd tag and the crowd size each stands for, in order of precedence.
CROWD_WORDS = [("tens", 10), ("dozens", 30), ("hundreds", 200), ("thousands", 2000)]

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_latin(col: Column | str) -> Column:
    """Lower-case Latin letters only; other scripts are kept as they are."""
    return F.translate(_c(col), UPPER_LATIN, LOWER_LATIN)


def plain_double(col: Column | str) -> Column:
    """Text that is a plain decimal number (surrounding blanks allowed) as DOUBLE, else null.

    '31,5', '1e3', 'NaN' and empty text give null.
    """
    t = F.trim(_c(col).cast("string"))
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def crowd_size(tags: Column | str) -> Column:
    """Crowd size estimate (INT) from the free-text crowd tag.

    The tag is lower-cased and trimmed; text after the last 'crowd size=' is used when present.
    Empty, missing or 'no report' give 0; the words tens/dozens/hundreds/thousands map to
    10/30/200/2000 in that order of precedence; a whole non-negative number is taken as is.
    """
    raw = _c(tags)
    low = F.trim(F.lower(raw))
    t = F.when(low.contains("crowd size="), F.trim(F.substring_index(low, "crowd size=", -1))).otherwise(low)
    expr = F.when(raw.isNull() | (t == "") | t.contains("no report"), F.lit(0))
    expr = expr.when(t.contains("tens") | (t == "10"), F.lit(10))
    for word, size in CROWD_WORDS[1:]:
        expr = expr.when(t.contains(word), F.lit(size))
    expr = expr.when(t.rlike("^[0-9]+$"), F.coalesce(t.try_cast("int"), F.lit(0)))
    return expr.otherwise(F.lit(0)).cast("int")


def actor_category(inter1: Column | str) -> Column:
    """Named actor category from the primary actor code; words, nulls and other codes are 'other'."""
    t = F.trim(_c(inter1))
    code = F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("decimal(38,0)"))
    expr = None
    for num, name in ACTOR_CATEGORIES.items():
        expr = F.when(code == num, F.lit(name)) if expr is None else expr.when(code == num, F.lit(name))
    return expr.otherwise(F.lit("other"))


def beyond_ascii(text: Column | str) -> Column:
    """The text if it has characters beyond ASCII, else null."""
    return F.when(F.octet_length(_c(text)) > F.length(_c(text)), _c(text))


def contains_any(text: Column, keywords: list[str]) -> Column:
    """True when the text holds any keyword as a substring; null text -> False.

    Plain searches: on long texts they take a small part of the time of one regular expression.
    """
    return F.coalesce(reduce(or_, [text.contains(k) for k in keywords]), F.lit(False))


def groups_found(text: Column, groups: list[list[str]]) -> Column:
    """The groups of keywords of which the text holds any as a substring, as the bits of a number; null text -> 0.

    Each group is searched in one walk through the text, whatever the number of its keywords.
    """
    patterns = ["|".join(map(re.escape, g)) for g in groups]

    @F.arrow_udf("int")
    def search(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), np.int32)
        for i, p in enumerate(patterns):
            found |= pc.fill_null(pc.match_substring_regex(texts, p), False).to_numpy(zero_copy_only=False).astype(np.int32) << i
        return pa.array(found)

    return search(text)
