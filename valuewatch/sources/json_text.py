"""Strict parsing of strings that must contain exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "rejected",
}


def _parse_envelope(text: Column, schema: str) -> Column:
    envelope = F.concat(
        F.lit('{"value":'),
        text,
        F.lit(',"length":'),
        F.octet_length(text).cast("string"),
        F.lit("}"),
    )
    return F.from_json(
        envelope, f"value struct<{schema}>, length int, rejected string", _OPTIONS
    )


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse `text` with `schema` into the struct `output_col`, which is null unless the text is a single JSON object.

    `from_json` stops after the first value, so it would accept concatenated records. To detect trailing content,
    the text is wrapped in an envelope whose last field is only reached if nothing follows the object. A type
    mismatch nulls the field without rejecting the object; only those rare rows are parsed again to validate syntax.
    """
    envelope = F.col("envelope")
    syntax_check = _parse_envelope(text, "unused string")
    is_valid_json = envelope["rejected"].isNull() | syntax_check["rejected"].isNull()
    value = F.when(
        (envelope["length"] == F.octet_length(text)) & is_valid_json, envelope["value"]
    )
    return (
        df.withColumn("envelope", _parse_envelope(text, schema))
        .withColumn(output_col, value)
        .drop("envelope")
    )
