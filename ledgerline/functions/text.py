"""Text cleaning and file-name expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import UNKNOWN_ORIGIN

# Characters treated as white space when trimming a cell: ASCII space, tab, LF,
# VT, FF, CR, the information separators U+001C..U+001F, NEL U+0085, no-break
# space U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is untouched."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_cell(col: Column) -> Column:
    """A raw CSV cell as the rules see it: NULL becomes '' and is then stripped."""
    return strip_unicode(F.coalesce(col, F.lit("")))


def base_name(path: Column) -> Column:
    """Text after the last '/' of an object path, taken literally."""
    return F.substring_index(path, "/", -1)


def origin_from_name(name: Column) -> Column:
    """Second '_' token of a file name (tokens may be empty), else the unknown origin."""
    return F.when(F.instr(name, "_") > 0, F.split(name, "_", -1).getItem(1)).otherwise(
        F.lit(UNKNOWN_ORIGIN)
    )
