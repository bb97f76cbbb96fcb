"""Jobs that prepare landed trades and train ridge models in a single run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.homes import MODEL_FEATURES, TARGET, FeatureColumns
from valuewatch.models.encoding import (
    filter_complete_rows,
    populated_features,
    is_complete,
)
from valuewatch.models.registry import Run
from valuewatch.models.ridge import RidgeModel
from valuewatch.operators import trade_files
from valuewatch.operators.execution import measure, run_together, stage, task_count
from valuewatch.operators.joins import skew_aware_join
from valuewatch.operators.trades import KEPT, TEST, TRAIN, SplitTrades, derive_features
from valuewatch.plans.modelling.training import record_runs
from valuewatch.plans.trades import landing, preparation
from valuewatch.plans.trades.preparation import PREPARED_COLUMNS, PreparationOptions
from valuewatch.sources import storage
from valuewatch.sources.tables import literal_table, read_table
from valuewatch.sources.versioned import VersionedTable

_DATASET_SCHEMA = """
    pref_code string, from_period int, to_period int, n_landed bigint, n_train bigint, n_test bigint,
    train_mae double, test_mae double"""
_ROUTE_SCHEMA = """
    route string, cutoff_date date, features string, n_train bigint, n_test bigint, n_left_out bigint,
    mae double, rmse double, mape double"""


def land_prepare_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and prepare the trade registry's responses, train a ridge model, and return row counts and MAE per dataset.

    Each stage reads the previous stage's output from the output folder: `landed_trades`, the CSV datasets in `landing`,
    and the train and test sets. The model replaces the production model only if its test MAE is strictly lower. If
    there are no complete training rows, no model is trained and the MAE columns are null.
    """
    folder = storage.resolve_output_folder(spark, output_dir, "land_prepare_train")
    landing.refresh_landed_trades(spark, data_dir, folder)
    landed_df = VersionedTable(spark, f"{folder}/landed_trades").read()
    cities_df = read_table(spark, data_dir, "municipalities").select(
        "city_code", "pref_code"
    )
    enriched_df = skew_aware_join(landed_df, cities_df, ["city_code"])
    partitioned_df = enriched_df.repartitionByRange(
        task_count(landed_df), *landing.DATASET_KEYS, "response_id", "record_no"
    )
    records = measure(partitioned_df.select(*landing.DATASET_KEYS, "record"))
    if not records.n_rows:
        return literal_table(spark, [], _DATASET_SCHEMA)
    landing.write_datasets(records.rows, f"{folder}/landing")

    preparation.prepare_trade_folder(
        spark, data_dir, folder, landing_dir=f"{folder}/landing"
    )
    trades = preparation.load_prepared_trades(
        spark, folder, ["file_name", *PREPARED_COLUMNS]
    )
    scored_df = trades.rows.withColumn("prediction_yen", F.lit(None).cast("double"))
    if run := _train_and_register(trades, MODEL_FEATURES, folder):
        scored_df = run.model.predict(trades.rows)

    split_filters = {split: F.col("split") == split for split in (TRAIN, TEST)}
    abs_error = F.abs(F.col(TARGET) - F.col("prediction_yen"))
    metrics_df = scored_df.groupBy(
        landing.dataset_name_from_file(F.col("file_name")).alias("dataset")
    ).agg(
        *(
            F.count_if(split_filters[split]).alias(f"n_{split}")
            for split in split_filters
        ),
        *(
            F.avg(F.when(split_filters[split], abs_error)).alias(f"{split}_mae")
            for split in split_filters
        ),
    )
    landed_counts_df = records.rows.groupBy(*landing.DATASET_KEYS).agg(
        F.count("*").alias("n_landed")
    )
    summary_df = landed_counts_df.withColumn("dataset", landing.dataset_name()).join(
        metrics_df, "dataset", "left"
    )
    return summary_df.drop("dataset").fillna(
        0, [f"n_{split}" for split in split_filters]
    )


def train_per_price_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Prepare data and train a separate ridge model per file route, so actual and proxy prices are never mixed.

    Reads all CSV files under `landing_dir`, defaulting to the data folder's `trade_files`. Each route with a valid
    record gets a subfolder with its train and test sets, `ModelRegistry` and training summary. Its model uses the
    features populated in at least one training row, and rows missing any of those numeric features are excluded.
    `unpriced_files` lists the files that yield no price.
    """
    records = trade_files.priced_records(
        trade_files.csv_files(
            preparation.read_landed_files(spark, data_dir, landing_dir)
        )
    )
    folder = storage.resolve_output_folder(spark, output_dir, "train_per_price_source")
    features_df = derive_features(trade_files.parse_records(records))
    features_df = features_df.select("route", "outcome", "file_name", *PREPARED_COLUMNS)
    valid_routes = F.collect_set(F.when(F.col("outcome") == KEPT, F.col("route")))
    staged, _ = run_together(
        spark,
        lambda: stage(features_df, routes=valid_routes),
        lambda: preparation.report_unpriced_files(records, folder),
    )
    train_fns = (
        partial(_train_on_route, staged.rows, route, f"{folder}/{route}")
        for route in staged.metrics["routes"]
    )
    return literal_table(spark, sorted(run_together(spark, *train_fns)), _ROUTE_SCHEMA)


def _train_on_route(parsed: DataFrame, route: str, folder: str) -> tuple:
    columns = ["file_name", *PREPARED_COLUMNS]
    preparation.publish_train_test_sets(
        parsed.where(F.col("route") == route), columns, folder, PreparationOptions()
    )
    trades = preparation.load_prepared_trades(parsed.sparkSession, folder, columns)
    features = populated_features(trades.train)
    count_exprs = (
        F.count_if(is_complete(features) & (F.col("split") == split))
        for split in (TRAIN, TEST)
    )
    n_train, n_test = trades.rows.agg(*count_exprs).first()
    run = _train_and_register(trades, features, folder)
    metrics = (run.mae, run.rmse, run.mape) if run else (None, None, None)
    n_excluded = trades.n_kept - n_train - n_test
    return (
        route,
        trades.cutoff,
        ",".join(sorted(features.names)),
        n_train,
        n_test,
        n_excluded,
        *metrics,
    )


def _train_and_register(
    trades: SplitTrades, features: FeatureColumns, folder: str
) -> Run | None:
    """Fit a ridge model on the complete training rows and register it in `folder`. Return None if there are none."""
    train_df, test_df = (
        filter_complete_rows(df, features) for df in (trades.train, trades.test)
    )
    if train_df.isEmpty():
        return None
    run = Run.train(lambda: RidgeModel.fit(train_df, features), test_df)
    record_runs(train_df.sparkSession, folder, [run], features, run.model.n_train)
    return run
