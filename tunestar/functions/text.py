"""Text cleanup applied while loading: blank values become NULL and over-long
values are cut to a byte width without splitting a character.

All functions return Spark Column expressions built from built-ins, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white-space characters: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def is_blank(c: Column) -> Column:
    """True for '' and white-space-only text, NULL for NULL.

    Trimming on the left ends at the first other character, so long texts cost no more than
    short ones; a regular expression or trimming both ends reads them whole.
    """
    return F.ltrim(c, F.lit(WHITESPACE)) == F.lit("")


def blank_as_null(c: Column) -> Column:
    """'' and white-space-only text become NULL; any other text is kept as is."""
    return F.when(~is_blank(c), c)


def cut_to_bytes(c: Column, width: int) -> Column:
    """Longest prefix of whole characters whose UTF-8 encoding fits `width` bytes.

    In the first width+1 bytes of the text, every character that starts there
    except the last one ends within `width` bytes: the last one either starts
    at byte width+1 or runs past it. Spark counts the characters of a byte
    prefix by their first bytes, so the kept length is that count minus one.
    """
    starts = F.length(F.substring(c.cast("binary"), 1, width + 1).cast("string"))
    return F.when(F.octet_length(c) <= width, c).otherwise(c.substr(F.lit(1), starts - 1))


def clean_text(c: Column, width: int | None) -> Column:
    """Load rule for text: blanks become NULL, then long text is cut to its width."""
    kept = blank_as_null(c)
    return kept if width is None else cut_to_bytes(kept, width)


def was_blanked(c: Column) -> Column:
    """True when non-NULL source text is turned into NULL by `blank_as_null`."""
    return c.isNotNull() & is_blank(c)


def was_cut(c: Column, width: int) -> Column:
    """True when kept source text is longer than its width and therefore cut."""
    return c.isNotNull() & ~is_blank(c) & (F.octet_length(c) > width)
