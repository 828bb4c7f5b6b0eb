"""The JSON value of a keyed count message, ``{"productId": "7", "count": 2}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.functions.text import col_of
from shopflow.schemas import COUNT_VALUE_DDL

_PARSE_SCHEMA = COUNT_VALUE_DDL + ", _corrupt string"
_ONE_OBJECT = r"^\s*\{(?s:.*)\}\s*\z"


def encode_count_value(product_id, count) -> Column:
    return F.to_json(F.struct(col_of(product_id).alias("productId"),
                              col_of(count).cast("bigint").alias("count")))


def parsed_count_value(value) -> Column:
    return F.from_json(col_of(value), _PARSE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})


def count_value_parses(value, parsed: Column | None = None) -> Column:
    """A JSON object with a string productId and an integer count; order free, extras ignored.

    ``parsed`` may pass the already parsed value.
    """
    value = col_of(value)
    # as the only element of a list, an object cannot have text behind it
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    product_type = F.schema_of_variant(F.try_variant_get(listed, "$[0].productId", "variant"))
    parsed = parsed_count_value(value) if parsed is None else parsed
    ok = (value.isNotNull()
          & value.rlike(_ONE_OBJECT)
          & F.try_variant_get(listed, "$[1]", "variant").isNull()
          & parsed.isNotNull()
          & parsed["_corrupt"].isNull()
          & parsed["productId"].isNotNull()
          & parsed["count"].isNotNull()
          & (product_type == "STRING"))  # not a number coerced to text
    return F.coalesce(ok, F.lit(False))
