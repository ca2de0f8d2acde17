"""Column expressions for text cleaning and quote folding. All run JVM-side inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _char_range(first: int, last: int) -> str:
    return "".join(chr(c) for c in range(first, last + 1))


# The white space stripped from both ends of a text cell: the characters Python's str.strip()
# removes. U+0009..U+000D, U+001C..U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000. Spark's trim() only removes U+0020.
WHITESPACE = (
    _char_range(0x09, 0x0D)
    + _char_range(0x1C, 0x20)
    + "\u0085\u00a0\u1680"
    + _char_range(0x2000, 0x200A)
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Quote characters the load scripts rewrite: left and right double quotation marks, the low
# double quotation mark, left and right single quotation marks, the ASCII double quote and the
# ASCII apostrophe.
TYPOGRAPHIC_DOUBLE_QUOTES = "\u201c\u201d\u201e"
TYPOGRAPHIC_SINGLE_QUOTES = "\u2018\u2019"
QUOTE_CHARACTERS = TYPOGRAPHIC_DOUBLE_QUOTES + TYPOGRAPHIC_SINGLE_QUOTES + "\"'"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space; inner spaces and case stay."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def clean_text(c: Column) -> Column:
    """Strip white space, then turn the empty string into NULL."""
    return blank_to_null(strip_ws(c))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def fold_quotes_sqlite(c: Column) -> Column:
    """Typographic double quotes become ``"``, typographic single quotes ``'``; then every ``'``
    is doubled, as a SQLite string literal needs."""
    folded = F.translate(c, TYPOGRAPHIC_DOUBLE_QUOTES + TYPOGRAPHIC_SINGLE_QUOTES, '"""' + "''")
    return F.replace(folded, F.lit("'"), F.lit("''"))


def fold_quotes_oracle(c: Column) -> Column:
    """Every quote character, straight or typographic, becomes two apostrophes, which Oracle
    loads as one apostrophe."""
    single = F.translate(c, QUOTE_CHARACTERS, "'" * len(QUOTE_CHARACTERS))
    return F.replace(single, F.lit("'"), F.lit("''"))


def oracle_loaded_text(c: Column) -> Column:
    """The text Oracle stores for a value of the Oracle script: each quote becomes one apostrophe."""
    return F.translate(c, QUOTE_CHARACTERS, "'" * len(QUOTE_CHARACTERS))


def has_quote(c: Column) -> Column:
    """True when the text holds any of the quote characters the scripts rewrite."""
    pattern = "[" + "".join(QUOTE_CHARACTERS) + "]"
    return c.rlike(pattern)
