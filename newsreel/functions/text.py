"""Text cleaning and the repeatable placeholder score, as JVM-side columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's ``\s`` matches in Unicode mode, written as a Java
# regex class: tab to carriage return, 0x1C-0x1F, space, NEL, no-break space,
# ogham space, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A tag for the cleaning rule: '<', at least one character other than '>', '>'.
TAG_PATTERN = r"<[^>]+>"

# Seed of the default repeatable scorer.
DEFAULT_SCORE_SEED = 42


def collapse_whitespace(col: Column) -> Column:
    """Replace every white-space run by one space and trim the ends."""
    return F.trim(F.regexp_replace(col, WHITESPACE_CLASS + "+", " "))


def clean_text(col: Column) -> Column:
    """The cleaning rule: delete tags, then collapse white space and trim."""
    return collapse_whitespace(F.regexp_replace(col, TAG_PATTERN, ""))


def word_count(col: Column) -> Column:
    """Number of space-separated words; 0 for the empty string."""
    return F.when(col == "", F.lit(0)).otherwise(F.size(F.split(col, " ")))


def hash_score(col: Column, seed: int = DEFAULT_SCORE_SEED) -> Column:
    """Repeatable score in [0, 1): the first 8 hex digits of md5(seed:text)
    read as an unsigned 32-bit number and divided by 2^32.

    It depends only on the text, never on partitioning or the run.  It is a
    placeholder for a real scorer, not a sentiment measure.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col))
    high = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return high.cast("double") / F.lit(float(2 ** 32))


def normalise_label(col: Column) -> Column:
    """Trim and lower-case a label."""
    return F.lower(F.trim(col))


def url_host(col: Column) -> Column:
    """Host part of an absolute http(s) URL, lower-cased ('' when absent)."""
    return F.lower(F.regexp_extract(col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]*)", 1))
