"""String helpers: trimming, blanks, JSON string literals and UTC text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.constants import EVENT_TIME_FORMAT

# Characters U+0000 to U+0020, which a Java-style trim removes from both ends.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A whole value that is exactly one JSON string literal.
_JSON_STRING_LITERAL = r'^"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'

# A timestamp written as "yyyy-MM-dd HH:mm:ss UTC".
_UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def control_trim(c) -> Column:
    """Trim every character up to U+0020 from both ends (Spark's trim keeps tabs)."""
    return F.regexp_replace(col_of(c), _EDGE_CONTROL, "")


def blank_to_null(c) -> Column:
    """The empty string becomes null; anything else is kept."""
    return F.nullif(col_of(c), F.lit(""))


def strip_one_cr(c) -> Column:
    """Remove one trailing carriage return, if there is one."""
    c = col_of(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def to_json_string(c) -> Column:
    """Encode a string as a JSON string literal (quotes and escapes added)."""
    encoded = F.to_json(F.array(col_of(c)))
    return encoded.substr(F.lit(2), F.length(encoded) - 2)


def is_json_string_literal(c) -> Column:
    return col_of(c).rlike(_JSON_STRING_LITERAL)


def decode_json_string(c) -> Column:
    """Decode a value that is wholly one JSON string literal; keep other values as they are.

    A literal without escapes is just unwrapped; only values with a
    backslash go through the JSON parser.
    """
    c = col_of(c)
    decoded = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>").getItem(0)
    plain = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2) & ~c.contains("\\")
    inner = c.substr(F.lit(2), F.length(c) - 2)
    return (F.when(plain & ~inner.contains('"') & ~inner.rlike(r"[\x00-\x1f]"), inner)
            .when(is_json_string_literal(c), F.coalesce(decoded, c))
            .otherwise(c))


def parse_utc_text(c) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss UTC``; anything else (or an invalid date) is null.

    The zone is read from the text, so the result does not depend on the
    session time zone.
    """
    c = col_of(c)
    return F.when(c.rlike(_UTC_TEXT),
                  F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT)))


def utc_text(ts) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss UTC`` whatever the session time zone."""
    secs = F.unix_seconds(col_of(ts))
    day = F.floor(secs / F.lit(86400))
    second_of_day = secs - day * F.lit(86400)
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")

    def two_digits(value):
        return F.lpad(value.cast("int").cast("string"), 2, "0")

    clock = F.concat_ws(":", two_digits(second_of_day / 3600),
                        two_digits((second_of_day % 3600) / 60),
                        two_digits(second_of_day % 60))
    return F.when(col_of(ts).isNotNull(), F.concat(date_text, F.lit(" "), clock, F.lit(" UTC")))
