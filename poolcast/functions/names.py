"""Name cleaning of the form's free-text `Nombre` answers, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including tab, no-break and
# ideographic spaces and the ASCII information separators 0x1C-0x1F, which
# Python's str.strip also removes. Plain `trim` only removes ASCII spaces.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A run of letters of any script, or a run of anything else.
_RUNS = r"\p{L}+|\P{L}+"
_STARTS_LETTER = r"^\p{L}"
_LETTERS_AND_SPACES = r"^[\p{L} ]*$"


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    `initcap` alone only starts words after a space, which would give
    "O'dell" and "Ana-lía"; splitting into letter runs first gives "O'Dell"
    and "Ana-Lía".
    """
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)
    cased = F.transform(runs, lambda r: F.when(r.rlike(_STARTS_LETTER), F.initcap(r)).otherwise(r))
    # Words of letters separated by plain spaces need no splitting: initcap alone is exact.
    return (F.when(c.rlike(_LETTERS_AND_SPACES), F.initcap(c))
            .when(c.isNotNull(), F.array_join(cased, "")))


def clean_name(c: Column) -> Column:
    """Strip, then title-case: the name before the alias lookup."""
    return title_case(strip_outer_space(c))
