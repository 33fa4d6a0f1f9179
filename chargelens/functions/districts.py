"""Two rules for the district (구) of an address.

The pattern rule, used by the warehouse, takes the first Hangul word ending
in 구 anywhere in the address; the address-word rule, used by the
exploratory analyses, takes the address's second whitespace-separated word.
They agree on clean Seoul addresses and differ elsewhere, so both are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hangul syllables U+AC00 to U+D7A3 ending in 구 (district).
DISTRICT_PATTERN = "([가-힣]+구)"

# Any Unicode white space, including the ideographic space U+3000.
WHITESPACE_RUN = r"[\s\p{Z}\x{3000}]+"
WORD = r"[^\s\p{Z}\x{3000}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def district_by_pattern(address) -> Column:
    """Leftmost longest match of Hangul syllables ending in 구; '' if none, NULL for NULL."""
    return F.regexp_extract(_col(address), DISTRICT_PATTERN, 1)


def district_by_token(address) -> Column:
    """Second word after splitting on runs of white space; NULL if fewer than two words."""
    words = F.regexp_extract_all(_col(address), F.lit(WORD), 0)
    return F.get(words, 1)
