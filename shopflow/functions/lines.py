"""Parsing one CSV event line into the nine typed fields.

Rules: one trailing carriage return is stripped and empty lines are
skipped.  Fields are split on commas; a field wholly in double quotes may
hold commas and loses its quotes.  Nothing is trimmed, and an empty field,
quoted or not, is null.  A line loads only if it has exactly nine fields,
its time reads as ``yyyy-MM-dd HH:mm:ss UTC`` and its price is blank or
fits ``decimal(12,2)``; so a header line never loads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.functions.text import col_of, parse_utc_text, strip_one_cr
from shopflow.schemas import PRICE_TYPE

# A field after its comma: wholly in double quotes, or else up to the next comma.
_FIELD = r',("[^"]*"(?=,|\z)|[^,]*)'
# A price that fits decimal(12,2): up to 10 integer digits and 2 decimals.
_PRICE_TEXT = r"^[+-]?[0-9]{1,10}(\.[0-9]{1,2})?\z"

EMPTY = "empty"
PARSED = "parsed"
REJECTED = "rejected"


def clean_line(line) -> Column:
    return strip_one_cr(col_of(line))


def split_line(line) -> Column:
    """Split on commas, but for those in a field wholly in double quotes; empty fields stay."""
    line = col_of(line)
    return F.when(line.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD))) \
        .otherwise(F.split(line, ",", -1))


def _unquote_or_null(field: Column) -> Column:
    wholly_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    unquoted = F.when(wholly_quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)
    return F.nullif(unquoted, F.lit(""))


def line_fields(line) -> Column:
    """The fields of a cleaned line, unquoted, with empty fields as null."""
    return F.transform(split_line(line), _unquote_or_null)


def price_fits(price_text) -> Column:
    price_text = col_of(price_text)
    return price_text.isNull() | price_text.rlike(_PRICE_TEXT)


def line_status(cleaned, fields) -> Column:
    """``empty``, ``parsed`` or ``rejected`` for a cleaned line and its fields."""
    cleaned, fields = col_of(cleaned), col_of(fields)
    loads = ((F.size(fields) == 9)
             & parse_utc_text(F.get(fields, 0)).isNotNull()
             & price_fits(F.get(fields, 6)))
    return (F.when(cleaned == "", F.lit(EMPTY))
            .when(loads, F.lit(PARSED))
            .otherwise(F.lit(REJECTED)))


def typed_fields(fields) -> list[Column]:
    """The nine typed event columns from the fields of a parsed line."""
    fields = col_of(fields)
    return [
        parse_utc_text(F.get(fields, 0)).alias("event_time"),
        F.get(fields, 1).alias("event_type"),
        F.get(fields, 2).alias("product_id"),
        F.get(fields, 3).alias("category_id"),
        F.get(fields, 4).alias("category_code"),
        F.get(fields, 5).alias("brand"),
        F.get(fields, 6).try_cast(PRICE_TYPE).alias("price"),
        F.get(fields, 7).alias("user_id"),
        F.get(fields, 8).alias("user_session"),
    ]
