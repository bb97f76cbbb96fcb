"""Look up prefecture codes by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_prefecture_code(names_df: DataFrame, prefectures: DataFrame) -> DataFrame:
    """Add `pref_code` to rows with distinct `prefecture` names, using null for unmatched names.

    An exact match takes precedence over a match with one trailing 都, 府 or 県 removed, because some names
    themselves end in one of those characters.
    """
    lookup_df = prefectures.groupBy("pref_name").agg(F.min("pref_code"))
    return (
        names_df.withColumn("stem", F.regexp_replace("prefecture", r"[都府県]\z", ""))
        .join(lookup_df.toDF("prefecture", "full_code"), "prefecture", "left")
        .join(lookup_df.toDF("stem", "stem_code"), "stem", "left")
        .select(
            *names_df.columns, F.coalesce("full_code", "stem_code").alias("pref_code")
        )
    )
