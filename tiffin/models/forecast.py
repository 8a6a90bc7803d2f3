"""Daily forecast of closed orders per restaurant."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import day
from tiffin.models.quality import report_metrics, store_predictions
from tiffin.operators.lookups import lookup
from tiffin.plans.orders import is_closed
from tiffin.session import materialize
from tiffin.storage.warehouse import Warehouse

MODEL_NAME = "order_forecast"
HALF_LIFE_DAYS = 42
# Pseudo-count added to each weekday's orders, so that a short history gives weekday factors close to 1.
WEEKDAY_PRIOR_ORDERS = 20


def forecast_orders(
    warehouse: Warehouse, latest_orders: DataFrame, start_date: date, days: int = 14
) -> DataFrame:
    """Forecast ``days`` days from ``start_date`` using earlier orders, and return predictions alongside actuals.

    A forecast is the restaurant's level, an exponentially weighted mean of its daily orders, times a
    weekday factor shared by all restaurants. Reports the mean squared error alongside two baselines:
    predicting zero and repeating the last week.
    """
    closed_orders = latest_orders.filter(is_closed()).dropna(
        subset=["order_ts", "restaurant_id"]
    )
    daily_counts = materialize(
        closed_orders.groupBy(
            "restaurant_id", F.datediff("order_ts", day(start_date)).alias("day_no")
        ).count()
    )
    history = daily_counts.filter("day_no < 0").selectExpr(
        "*", "pmod(day_no, 7) AS weekday"
    )

    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    # Normalize by the total weight of all days since the first order, including days without orders.
    level_sql = f"sum(count * pow({decay}, -day_no - 1)) * {1 - decay} / (1 - pow({decay}, greatest(-min(day_no), 7)))"
    levels = history.groupBy("restaurant_id").agg(
        F.expr(f"round({level_sql}, 9) AS level")
    )
    weekday_factors = (
        history.groupBy("weekday")
        .agg(F.sum("count").alias("orders"))
        .selectExpr(
            "weekday",
            f"(orders + {WEEKDAY_PRIOR_ORDERS}) / (sum(orders) OVER () / 7 + {WEEKDAY_PRIOR_ORDERS}) AS factor",
        )
    )

    horizon = levels.selectExpr("*", f"explode(sequence(0, {days - 1})) AS day_no")
    grid = horizon.selectExpr("*", "pmod(day_no, 7) AS weekday")
    last_week = history.filter("day_no >= -7").selectExpr(
        "restaurant_id", "weekday", "count AS last_week"
    )
    joined = (
        lookup(grid, weekday_factors, ["weekday"])
        .join(daily_counts, ["restaurant_id", "day_no"], "left")
        .join(last_week, ["restaurant_id", "weekday"], "left")
    )
    forecast = joined.selectExpr(
        "restaurant_id",
        f"date_add(DATE '{start_date}', day_no) AS forecast_date",
        "coalesce(count, 0) AS actual_orders",
        "level * coalesce(factor, 1) AS predicted_orders",
        "coalesce(last_week, 0) AS last_week",
    )
    predictions = store_predictions(warehouse, MODEL_NAME, forecast)
    metrics = predictions.selectExpr(
        "avg(pow(actual_orders - predicted_orders, 2)) AS model_error",
        "avg(pow(actual_orders, 2)) AS zero_error",
        "avg(pow(actual_orders - last_week, 2)) AS last_week_error",
    )
    report_metrics(warehouse, MODEL_NAME, metrics)
    return predictions.drop("last_week")
