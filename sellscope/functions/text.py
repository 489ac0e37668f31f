"""Text helpers shared by the cleaning jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): TAB..CR, NEL and every
# separator (space, line and paragraph separators, NBSP and friends).
UNICODE_SPACE = r"[\t-\r\x{85}\p{Z}]"


# The same characters listed one by one (the White_Space property): TAB, LF, VT, FF,
# CR, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD through HAIR SPACE,
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL
# SPACE and IDEOGRAPHIC SPACE.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_unicode(c: Column) -> Column:
    """Strip Unicode white space from both ends of a string column (no regular expression)."""
    return F.btrim(c, F.lit(UNICODE_SPACE_CHARS))


def normalize_header_name(name: str) -> str:
    """Strip a header, then turn every run of CR, LF or tab into one space.

    Inner double spaces are kept, as in the extracts' own headers.
    """
    return re.sub(r"[\r\n\t]+", " ", name.strip())


def normalize_header(c: Column) -> Column:
    """Column form of :func:`normalize_header_name`, for header inventories."""
    return F.regexp_replace(trim_unicode(c), r"[\r\n\t]+", " ")
