"""Reading event messages the way each consumer does.

Two consumers read the ``views`` and ``purchases`` topics differently, and
both behaviours define results:

* The live counter deletes every double quote, drops trailing commas,
  splits on commas and needs at least nine fields; the product id is the
  third field, untrimmed.  Escapes such as ``\\u00e9`` stay literal.
* The leaderboard consumer decodes a value that is wholly one JSON string
  literal, splits on commas keeping trailing empty fields, needs at least
  six fields and trims each field of characters up to U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.functions.text import (blank_to_null, col_of, control_trim,
                                     decode_json_string, parse_utc_text)


def counter_fields(value) -> Column:
    stripped = F.regexp_replace(F.translate(col_of(value), '"', ""), r",+\z", "")
    return F.split(stripped, ",", -1)


def consumer_fields(value) -> Column:
    return F.split(decode_json_string(value), ",", -1)


def consumer_columns(value, parts: Column | None = None) -> dict[str, Column]:
    """Typed columns of the leaderboard consumer, plus ``accepted``.

    ``parts`` may pass the already split fields of ``value``.
    """
    value = col_of(value)
    parts = consumer_fields(value) if parts is None else parts
    event_time = parse_utc_text(control_trim(F.get(parts, 0)))
    accepted = value.isNotNull() & (F.size(parts) >= 6) & event_time.isNotNull()
    return {
        "accepted": F.coalesce(accepted, F.lit(False)),
        "event_time": event_time,
        "event_type": control_trim(F.get(parts, 1)),
        "product_id": control_trim(F.get(parts, 2)),
        "category_code": blank_to_null(control_trim(F.get(parts, 4))),
        "brand": blank_to_null(control_trim(F.get(parts, 5))),
    }
