"""Model training and scoring jobs over a directory of tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardpost.plans import defaults
from wardpost.plans.models.dismissal import predict_dismissal_risk
from wardpost.plans.models.ledger_codes import suggest_codes
from wardpost.plans.models.volume import forecast_volume
from wardpost.sources.tables import read_table, read_tables


def predict_dismissal(
    spark: SparkSession, data_dir: str, train_before: date = date(2023, 11, 1)
) -> DataFrame:
    """Predict each recent request's dismissal probability so staff can review high-risk requests first."""
    return predict_dismissal_risk(
        *read_tables(spark, data_dir, "requests", "charges"), train_before
    )


def suggest_ledger_codes(
    spark: SparkSession, data_dir: str, train_before: date = date(2023, 9, 1)
) -> DataFrame:
    """Predict the most likely general ledger code for each charge description."""
    return suggest_codes(read_table(spark, data_dir, "charges"), train_before)


def forecast_request_volume(
    spark: SparkSession, data_dir: str, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily request volume per facility for the period's last `horizon_days`, training on the rest."""
    train_end = defaults.PERIOD_END - timedelta(days=horizon_days)
    return forecast_volume(
        read_table(spark, data_dir, "requests"),
        defaults.PERIOD_START,
        train_end,
        horizon_days,
    )
