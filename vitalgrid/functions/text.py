"""Column expressions shared by every job.

All helpers return built-in Spark ``Column`` expressions, so they run inside
whole-stage code generation on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when text is stripped: ASCII whitespace,
# the no-break space and the other Unicode space separators, plus the
# information separators that Python's str.strip() also removes.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Decimal text: optional sign, digits with an optional point, optional
# exponent. Thousands separators, NaN and infinity do not qualify.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integer text: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Whole-number text: an integer, optionally followed by a point and zeros.
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces).

    A character-set trim: it looks only at the ends of the text, so long
    values cost no more than short ones.
    """
    return F.trim(col_of(c), F.lit(WHITESPACE_CHARS))


def maybe_padded(cols: list[str]) -> Column:
    """False where ``strip_ws`` changes none of the text columns, found by a single look at all of them.

    The values are joined between delete characters.  Next to one, anything but
    visible ASCII may be whitespace; a letter with an accent gives a needless True.
    """
    edge, other = "\x7f", r"[^!-\x7f]"
    return F.concat(F.lit(edge), F.concat_ws(edge, *cols), F.lit(edge)).rlike(rf"\x7f(?:{other}|(?<={other}\x7f))")


def name_key(c: str | Column) -> Column:
    """Matching key for names: case and trailing spaces ignored."""
    return F.lower(F.rtrim(col_of(c)))


def is_present(c: str | Column) -> Column:
    """Non-NULL and not empty; a value of only spaces counts as empty."""
    x = col_of(c)
    return x.isNotNull() & (F.rtrim(x) != F.lit(""))


def parse_decimal_text(c: str | Column, target: str = "double") -> Column:
    """Stripped text as a number when it is plain decimal text, else NULL."""
    return _parse(c, DECIMAL_TEXT, target)


def parse_integer_text(c: str | Column) -> Column:
    """Stripped integer text as INT (NULL when out of range or not integer)."""
    return _parse(c, INTEGER_TEXT, "int")


def _parse(c: str | Column, pattern: str, target: str) -> Column:
    """Stripped text that matches ``pattern`` as ``target``; most values need no stripping, which costs more."""
    return F.coalesce(*[F.when(x.rlike(pattern), x.try_cast(target)) for x in (col_of(c), strip_ws(c))])


def parse_whole_number(c: str | Column) -> Column:
    """'2019' and '2019.0' give 2019; fractions and other text give NULL."""
    s = strip_ws(c)
    return F.coalesce(
        _parse(c, INTEGER_TEXT, "int"),
        F.when(s.rlike(WHOLE_TEXT), F.regexp_replace(s, r"\.0*$", "").try_cast("int")))


def joined_key(parts: list[str | Column]) -> Column:
    """Entity key: parts joined by '|', NULL parts as '', dates as yyyy-MM-dd.

    Parts are neither trimmed nor escaped, so different tuples can produce
    the same key; ``customer_key_collisions`` reports such cases.
    """
    return F.concat_ws("|", *[F.coalesce(col_of(p).cast("string"), F.lit("")) for p in parts])


def date_text(c: str | Column) -> Column:
    return F.date_format(col_of(c), "yyyy-MM-dd")


def state_code_ok(c: str | Column) -> Column:
    """Bridge state rule: non-NULL and two characters once trailing spaces go."""
    x = col_of(c)
    return x.isNotNull() & (F.length(F.rtrim(x)) == 2)


def state_code(c: str | Column) -> Column:
    """State code as stored in the bridge: trimmed and upper-cased."""
    return F.upper(F.trim(col_of(c)))


def tuple_text(cols: list[str | Column]) -> Column:
    """Attribute tuple as text: values joined by '|', NULL as ''."""
    return F.concat_ws("|", *[F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols])
