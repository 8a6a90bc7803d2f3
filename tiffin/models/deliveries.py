"""Models that predict delivery duration and the probability of a low rating."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import minutes_between, timestamp_literal
from tiffin.models.effects import EffectsModel
from tiffin.models.quality import report_metrics, store_predictions
from tiffin.operators.lookups import lookup
from tiffin.session import materialize
from tiffin.storage.warehouse import Warehouse

# A longer duration means that the delivery was recorded late, not that it actually took that long.
MAX_PLAUSIBLE_MINUTES = 240
ROC_STEPS = 10_000

# Labels are rounded to tenths of a minute, which keeps cardinality low enough for an exact median. Residuals
# are clipped at 20 minutes to limit the influence of outliers, and each factor value is smoothed with three
# zero-residual deliveries so that rare values shrink towards the average.
DURATION_MODEL = EffectsModel(
    name="delivery_time",
    factors=("order_hour", "restaurant_id", "courier_id"),
    intercept="median(round(label, 1))",
    effect="sum(least(greatest(label - score, -20), 20)) / (count(*) + 3)",
)

# Scores are log-odds. An effect is the log ratio of the observed odds to those predicted so far, smoothed
# with a prior of ten deliveries at the predicted rate.
_MEAN_PROBABILITY_SQL = "avg(1 / (1 + exp(-score)))"
LOW_RATING_MODEL = EffectsModel(
    name="low_rating",
    factors=("duration_band", "courier_id"),
    intercept="ln((sum(label) + 0.5) / (sum(1 - label) + 0.5))",
    effect=f"ln((sum(label) / {_MEAN_PROBABILITY_SQL} + 10) / (sum(1 - label) / (1 - {_MEAN_PROBABILITY_SQL}) + 10))",
)


def predict_durations(
    warehouse: Warehouse,
    deliveries: DataFrame,
    latest_orders: DataFrame,
    split_date: date,
) -> DataFrame:
    """Train on deliveries ordered before ``split_date`` and predict the duration in minutes of the later ones.

    Reports the mean absolute error alongside a baseline that always predicts the training median.
    """
    minutes = minutes_between("order_ts", "delivery_ts")
    durations = deliveries.select(
        "delivery_id", "order_id", "courier_id", "order_ts", minutes.alias("minutes")
    ).distinct()
    examples = materialize(
        lookup(
            durations,
            latest_orders.selectExpr("order_key AS order_id", "restaurant_id"),
            ["order_id"],
        ).selectExpr(
            "delivery_id",
            "order_ts",
            "hour(order_ts) AS order_hour",
            "restaurant_id",
            "courier_id",
            f"IF(minutes > 0 AND minutes <= {MAX_PLAUSIBLE_MINUTES}, minutes, NULL) AS label",
        )
    )
    scored = _fit_and_score(warehouse, DURATION_MODEL, examples, split_date).selectExpr(
        "delivery_id",
        "label AS actual_minutes",
        "IF(score < 1, 1, score) AS predicted_minutes",
        "intercept",
    )
    predictions = store_predictions(warehouse, DURATION_MODEL.name, scored)
    metrics = predictions.selectExpr(
        "avg(abs(actual_minutes - predicted_minutes)) AS model_error",
        "avg(abs(actual_minutes - intercept)) AS baseline_error",
    )
    report_metrics(warehouse, DURATION_MODEL.name, metrics)
    return predictions.drop("intercept")


def predict_low_ratings(
    warehouse: Warehouse, deliveries: DataFrame, split_date: date
) -> DataFrame:
    """Train on deliveries ordered before ``split_date`` and predict each later one's probability of a 1 to 3 rating.

    Reports the area under the ROC curve.
    """
    minutes = minutes_between("order_ts", "delivery_ts")
    durations = deliveries.select(
        "delivery_id", "courier_id", "order_ts", "rate", minutes.alias("minutes")
    ).distinct()
    examples = materialize(
        durations.selectExpr(
            "delivery_id",
            "order_ts",
            f"IF(minutes > 0 AND minutes <= {MAX_PLAUSIBLE_MINUTES}, floor(minutes / 5), -1) AS duration_band",
            "courier_id",
            "CASE WHEN rate BETWEEN 1 AND 3 THEN 1 WHEN rate BETWEEN 4 AND 5 THEN 0 END AS label",
        )
    )
    scored = _fit_and_score(
        warehouse, LOW_RATING_MODEL, examples, split_date
    ).selectExpr(
        "delivery_id", "label = 1 AS is_low", "1 / (1 + exp(-score)) AS low_probability"
    )
    predictions = store_predictions(warehouse, LOW_RATING_MODEL.name, scored)
    report_metrics(
        warehouse,
        LOW_RATING_MODEL.name,
        area_under_roc(predictions, "is_low", "low_probability"),
    )
    return predictions


def area_under_roc(df: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Return one row with the ROC AUC, the probability that a positive example scores above a negative one.

    Probabilities are bucketed into ``ROC_STEPS`` bins, and ties within a bin count as half.
    """
    bins = df.groupBy(F.expr(f"floor({probability_col} * {ROC_STEPS}) AS step")).agg(
        F.expr(f"double(count_if({label_col})) AS positives"),
        F.expr(f"double(count_if(NOT {label_col})) AS negatives"),
    )
    ranked = bins.selectExpr(
        "*", "sum(negatives) OVER (ORDER BY step) - negatives / 2 AS beaten"
    )
    return ranked.selectExpr(
        "try_divide(sum(positives * beaten), sum(positives) * sum(negatives)) AS area_under_roc"
    )


def _fit_and_score(
    warehouse: Warehouse, model: EffectsModel, examples: DataFrame, split_date: date
) -> DataFrame:
    is_training = F.col("order_ts") < timestamp_literal(split_date)
    model.fit(warehouse, examples.filter(is_training).filter("label IS NOT NULL"))
    return model.score(warehouse, examples.filter(~is_training))
