"""Text cleaning expressions.

All functions take and return Columns and stay inside Spark's generated code
where possible: no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# ASCII punctuation that starts a new word in title case (every printable
# ASCII symbol except the apostrophe, which stays inside words like "Shepherd's").
WORD_BREAK_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _regex_class(chars: str) -> str:
    """A regex character class matching exactly the given characters."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


WHITESPACE_CLASS = _regex_class(UNICODE_WHITESPACE)
WORD_BREAK_CLASS = _regex_class(UNICODE_WHITESPACE + WORD_BREAK_PUNCTUATION)


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space at both ends (Spark's trim strips only spaces)."""
    return F.btrim(as_column(col), F.lit(UNICODE_WHITESPACE))


def blank_to_null(col: Column | str) -> Column:
    """Trim Unicode white space at both ends, then turn the empty string into NULL."""
    return F.nullif(strip_unicode(col), F.lit(""))


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    A word starts at the beginning of the text or after white space or ASCII
    punctuation other than the apostrophe, so "sweet-tempered" becomes
    "Sweet-Tempered". Spark's initcap only breaks words at spaces.
    """
    pieces = F.split(as_column(col), f"(?<={WORD_BREAK_CLASS})")
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(capitalised, "")


def split_items(col: Column | str, sep: str = ",") -> Column:
    """Split text at a literal separator into cleaned, non-empty items.

    Each item is trimmed of Unicode white space; empty items are dropped; order
    and repeats are kept.
    """
    parts = F.split(as_column(col), _regex_class(sep) if len(sep) == 1 else sep)
    cleaned = F.transform(parts, lambda p: strip_unicode(p))
    return F.filter(cleaned, lambda p: p != F.lit(""))
