"""Column expressions for names, lists and CSV text.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The inside of a double-quoted CSV field, with doubled quotes.  Possessive
# quantifiers keep the regex engine from recursing on long cells.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
# One CSV field, found right after the start of the text or a comma: a quoted
# part with any text up to the next comma, or a run of non-comma text.
CSV_FIELD_PATTERN = rf'(?<=^|,)("{QUOTED_TEXT}"[^,]*+|[^,]*+)'
# Closed fields, then one whose quotes are still open at the end of the text.
OPEN_QUOTES_PATTERN = rf'\A(?:(?:"{QUOTED_TEXT}"[^,]*+|[^",][^,]*+|),)*+"{QUOTED_TEXT}\z'

BYTE_ORDER_MARK = "\ufeff"


def normalize_label(c: Column) -> Column:
    """Lookup label of a model name: every space removed, then lower-cased.

    Tabs, hyphens and other punctuation stay, so 'Bulk RNA-seq Level 2'
    becomes 'bulkrna-seqlevel2'.
    """
    return F.lower(F.replace(c, F.lit(" "), F.lit("")))


def strip_spaces(c: Column) -> Column:
    """Remove spaces (U+0020 only) at both ends; tabs stay."""
    return F.regexp_replace(c, r"^ +| +$", "")


def sanitize_name(c: Column) -> Column:
    """Warehouse-safe column name: each run of non-alphanumerics becomes '_'."""
    return F.regexp_replace(c, r"[^0-9a-zA-Z]+", "_")


def sanitize_name_text(name: str) -> str:
    """The same rule as :func:`sanitize_name`, for names held on the driver."""
    import re

    return re.sub(r"[^0-9a-zA-Z]+", "_", name)


def split_csv_fields(text: Column) -> Column:
    """Split one CSV record into its unquoted fields.

    Quoted fields may hold commas, line breaks and doubled quotes; a quote in
    the middle of an unquoted field is kept as text, and so is what follows a
    closing quote.  The result has one entry
    per field, so its size is the record's field count.
    """
    raw = F.regexp_extract_all(text, F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(raw, unquote_field)


def unquote_field(raw: Column) -> Column:
    inner = F.regexp_extract(raw, f'^"({QUOTED_TEXT})"', 1)
    rest = F.substring(raw, F.length(inner) + 3, F.length(raw))
    return F.when(raw.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(raw)


def ends_in_quotes(text: Column) -> Column:
    """Whether CSV text that begins at a field's start ends inside a quoted field."""
    return text.contains('"') & text.rlike(OPEN_QUOTES_PATTERN)


def null_if_token(value: Column, tokens: Iterable[str]) -> Column:
    """Null when the whole value is one of the missing-value spellings."""
    return F.when(~value.isin(list(tokens)), value)


def contains_any(c: Column, tokens: Iterable[str]) -> Column:
    """True when the text contains any token (case-sensitive); null-safe false."""
    tokens = list(tokens)
    if not tokens:
        return F.lit(False)
    cond = F.lit(False)
    for t in tokens:
        cond = cond | c.contains(t)
    return F.coalesce(cond, F.lit(False))
