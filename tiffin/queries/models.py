"""Model queries. Predictive models are trained on earlier data and applied to later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.models.deliveries import predict_durations, predict_low_ratings
from tiffin.models.forecast import forecast_orders
from tiffin.models.recommendations import suggest_products
from tiffin.models.segments import compute_rfm_features, segment_customers
from tiffin.queries.common import (
    LAST_RUN,
    TODAY,
    create_scratch_warehouse,
    load_sources,
    load_views,
)

FORECAST_START = date(2025, 1, 1)


def delivery_time_model(
    spark: SparkSession, folder: str, split_date: date = LAST_RUN
) -> DataFrame:
    """Return the predicted and actual duration in minutes of each delivery ordered on or after ``split_date``."""
    views = load_views(spark, folder)
    return predict_durations(
        create_scratch_warehouse(spark),
        views.sources["deliveries"],
        views.latest_orders,
        split_date,
    )


def low_rating_model(
    spark: SparkSession, folder: str, split_date: date = LAST_RUN
) -> DataFrame:
    """Predict the probability of a low rating for each delivery ordered on or after ``split_date``."""
    return predict_low_ratings(
        create_scratch_warehouse(spark),
        load_sources(spark, folder)["deliveries"],
        split_date,
    )


def restaurant_order_forecast(
    spark: SparkSession, folder: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Return each restaurant's forecast and actual closed order counts for the two weeks from ``start_date``."""
    return forecast_orders(
        create_scratch_warehouse(spark),
        load_views(spark, folder).latest_orders,
        start_date,
    )


def customer_segments(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        create_scratch_warehouse(spark),
        compute_rfm_features(load_views(spark, folder).sold_lines, today),
    )


def product_recommendations(
    spark: SparkSession, folder: str, split_date: date = LAST_RUN
) -> DataFrame:
    """Recommend five products for each loyalty account based on its purchases before ``split_date``."""
    return suggest_products(
        create_scratch_warehouse(spark),
        load_views(spark, folder).payment_lines,
        split_date,
    )
