"""Models trained on historical staged transactions and compared with later actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.models import (
    forecast,
    lapse_risk,
    overdue_risk,
    segments,
    status_projection,
)
from duebook.queries.outputs import output_folder
from duebook.sources.results import write_result
from duebook.sources.tables import STAGED

RISK_CUTOFF = date(2023, 7, 1)
FORECAST_START = date(2023, 10, 1)


def overdue_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Train an overdue risk model on instalments before the cutoff; score those on or after it."""
    return overdue_risk.fit_and_score(STAGED.read(spark, data_dir), cutoff)


def lapse_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Score the six-month lapse risk of each policy that is active at the cutoff."""
    staged = STAGED.read(spark, data_dir)
    return lapse_risk.score(lapse_risk.fit(staged, cutoff), staged, cutoff)


def customer_payment_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each customer to one of five segments; write each segment's size and feature means."""
    segmented = segments.segment_customers(STAGED.read(spark, data_dir))
    profiles = segments.segment_profiles(segmented)
    write_result(profiles, f"{output_folder(spark, output)}/segment_profiles")
    return segmented


def collections_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Forecast a quarter's collections per province and product, and write the error metrics."""
    predictions = forecast.forecast_collections(STAGED.read(spark, data_dir), start)
    errors = forecast.forecast_errors(predictions)
    write_result(errors, f"{output_folder(spark, output)}/forecast_errors")
    return predictions.drop("baseline_paid")


def policy_status_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the expected number of policies in each status over the next 24 instalments."""
    return status_projection.project_statuses(STAGED.read(spark, data_dir))
