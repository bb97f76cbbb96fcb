"""Drift baseline persistence: `<name>.json` holds the bin edges and the path to the profile table.

A folder may contain both a `ROLLING` baseline, which monitoring refreshes, and a `LAUNCH` baseline, which it does not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from valuewatch.functions.homes import FeatureColumns
from valuewatch.functions.times import format_file_timestamp
from valuewatch.operators.drift import Baseline
from valuewatch.sources import storage

ROLLING, LAUNCH = "baseline", "launch_baseline"

_PROFILE_SCHEMA = """
    feature string, bucket string, feature_type string, lower_edge double, upper_edge double, n bigint, share double"""


def has_baseline(spark: SparkSession, folder: str, name: str = ROLLING) -> bool:
    """Return whether the named baseline exists in `folder`."""
    return storage.exists(spark, f"{folder}/{name}.json")


def save_baseline(baseline: Baseline, folder: str, name: str = ROLLING) -> DataFrame:
    """Replace the named baseline and return the saved profile. Jobs reading the previous one are unaffected."""
    spark = baseline.bucket_counts.sparkSession
    timestamp = format_file_timestamp()
    profile_path = f"baseline_profiles/{timestamp}-{uuid.uuid4().hex}.parquet"
    baseline.profile().write.parquet(f"{folder}/{profile_path}")
    metadata = {
        "created_at_utc": timestamp,
        "profile": profile_path,
        "categorical": baseline.features.categorical,
        "edges": baseline.edges,
    }
    storage.write_json(spark, f"{folder}/{name}.json", metadata)
    return spark.read.schema(_PROFILE_SCHEMA).parquet(f"{folder}/{profile_path}")


def load_baseline(spark: SparkSession, folder: str, name: str = ROLLING) -> Baseline:
    """Load a baseline with its saved features and bin edges. Raises `MissingInputError` if it does not exist."""
    metadata = storage.require_json(spark, f"{folder}/{name}.json")
    profile = spark.read.schema(_PROFILE_SCHEMA).parquet(
        f"{folder}/{metadata['profile']}"
    )
    features = FeatureColumns(tuple(metadata["categorical"]), tuple(metadata["edges"]))
    return Baseline(
        features, metadata["edges"], profile.select("feature", "bucket", "n")
    )
