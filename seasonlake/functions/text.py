"""Expressions for cleaning names, keys and dates in string or binary columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonlake.league import TEAM_PREFIX

# Characters trimmed from user input: ASCII and Unicode spaces, line breaks and the byte order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def strip_to_null(text: Column) -> Column:
    """Trim surrounding whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def team_key(user_input: Column, prefix: str = TEAM_PREFIX) -> Column:
    """Normalize input such as `` 12 `` or ``team12`` to a team key, or null if blank. The prefix is case-sensitive."""
    text = strip_to_null(user_input)
    return F.when(text.startswith(prefix), text).otherwise(
        F.concat(F.lit(prefix), text)
    )


def repair_utf8(raw: Column) -> Column:
    """Convert a binary or string column to valid UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def needs_utf8_repair(raw: Column) -> Column:
    """Check whether ``repair_utf8`` would change the value. Returns false for null."""
    return raw.isNotNull() & ~F.is_valid_utf8(raw.cast("string"))


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Returns null for other formats and invalid dates."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
