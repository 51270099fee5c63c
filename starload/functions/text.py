"""Text expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schema import MEMBER_COLLATION, MISSING_LABEL, MISSING_TOKENS

# Characters removed from both ends of a value: the Unicode White_Space set
# (tab, line feed, vertical tab, form feed, carriage return, space, next
# line, no-break space, ogham space mark, the spaces U+2000..U+200A, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space) plus the ASCII information separators U+001C..U+001F.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c) -> Column:
    """Remove leading and trailing whitespace of any kind; inner text is kept.

    A text that begins and ends with a visible ASCII character, as most do, needs no search
    through the list of white space.
    """
    c = _col(c)
    return F.when(c.rlike("^[!-~](?s:.*[!-~])?\\z"), c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def is_missing(c) -> Column:
    """True for null or a value exactly equal to a missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def null_if_missing(c) -> Column:
    """The value itself, or null when it is null or a missing-value token."""
    return F.when(~is_missing(c), _col(c))


def clean_text(c, missing_label: str = MISSING_LABEL) -> Column:
    """Cleaned text member: missing values become the label, others are stripped."""
    return F.when(is_missing(c), F.lit(missing_label)).otherwise(strip_outer(c))


def fold(c, collation: str = MEMBER_COLLATION) -> Column:
    """The value under the member collation (case- and accent-insensitive).

    Grouping by this column puts 'Módulo Poniente' and 'MODULO PONIENTE' in
    one group; Spark hashes and compares it by collation key.
    """
    return F.collate(_col(c), collation)
