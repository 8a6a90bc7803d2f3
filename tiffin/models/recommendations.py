"""Product recommendations for loyalty accounts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.times import day, timestamp_literal
from tiffin.models.quality import report_metrics, store_predictions
from tiffin.operators.lookups import semi_join, lookup
from tiffin.session import materialize
from tiffin.storage.warehouse import Warehouse

MODEL = "product_suggestions"
HALF_LIFE_DAYS = 90
# Weight of the global popularity prior, expressed as a number of an account's own purchases.
POPULARITY_WEIGHT = 20

_USER_PRODUCT_KEY = ("bonus_user_id", "product_id")


def suggest_products(
    warehouse: Warehouse, payment_lines: DataFrame, split_date: date, top_n: int = 5
) -> DataFrame:
    """Recommend the ``top_n`` products for each account, trained on payment lines before ``split_date``.

    Customers tend to reorder food, so a score is the account's time-decayed purchase count for a product
    plus the product's weighted share of all purchases. Only previously bought or globally popular products
    can rank highest, so only those are scored. Reports the hit rate, the share of returning accounts that
    later bought a recommended product, alongside a baseline that recommends the best sellers to everyone.
    """
    is_training = F.col("event_ts") < timestamp_literal(split_date)
    # Decimal sums do not depend on summation order, so equal scores stay equal and ties break deterministically.
    weight = F.pow(0.5, F.datediff(day(split_date), "event_ts") / HALF_LIFE_DAYS).cast(
        "decimal(7,6)"
    )
    purchases = materialize(
        payment_lines.groupBy(*_USER_PRODUCT_KEY).agg(
            F.count_if(is_training).alias("lines"),
            F.sum(F.when(is_training, weight)).alias("own"),
            F.bool_or(~is_training).alias("bought_later"),
        )
    )
    training = purchases.filter("lines > 0")
    product_stats = training.groupBy("product_id").agg(
        F.sum("lines").alias("sold"), F.sum("own").alias("crowd")
    )
    product_stats = materialize(product_stats)

    recommendations = store_predictions(
        warehouse, MODEL, _top_products_per_account(training, product_stats, top_n)
    )
    best_sellers = _top_product_ids(product_stats, "sold", top_n)
    report_metrics(
        warehouse,
        MODEL,
        _compute_hit_rates(
            purchases.filter("bought_later"), recommendations, best_sellers
        ),
    )
    return recommendations


def _top_products_per_account(
    training: DataFrame, product_stats: DataFrame, top_n: int
) -> DataFrame:
    popular_ids = F.lit(_top_product_ids(product_stats, "crowd", top_n)).cast(
        "array<string>"
    )
    fallback = (
        training.select("bonus_user_id")
        .distinct()
        .select("*", F.explode(popular_ids), F.lit(0.0))
    )
    candidates = (
        training.select(*_USER_PRODUCT_KEY, "own")
        .union(fallback)
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.max("own").alias("own"))
    )

    total_weight = float(product_stats.agg(F.sum("crowd")).first()[0] or 1)
    score = F.col("own") + F.col("crowd") / total_weight * POPULARITY_WEIGHT
    scored = lookup(candidates, product_stats, ["product_id"]).withColumn(
        "score", score
    )
    position = F.row_number().over(
        Window.partitionBy("bonus_user_id").orderBy(F.desc("score"), "product_id")
    )
    ranked = scored.select(
        "bonus_user_id", position.alias("position"), "product_id", "score"
    )
    return ranked.filter(F.col("position") <= top_n)


def _top_product_ids(
    product_stats: DataFrame, metric_col: str, top_n: int
) -> list[str]:
    return [
        row.product_id
        for row in product_stats.orderBy(F.desc(metric_col), "product_id").take(top_n)
    ]


def _compute_hit_rates(
    holdout: DataFrame, recommendations: DataFrame, best_sellers: list[str]
) -> DataFrame:
    returning_purchases = semi_join(holdout, recommendations, ["bonus_user_id"]).join(
        recommendations, list(_USER_PRODUCT_KEY), "left"
    )
    account_hits = returning_purchases.groupBy("bonus_user_id").agg(
        F.expr("any(position IS NOT NULL) AS hit"),
        F.bool_or(F.col("product_id").isin(best_sellers)).alias("baseline_hit"),
    )
    return account_hits.selectExpr(
        "avg(int(hit)) AS model_hit_rate", "avg(int(baseline_hit)) AS baseline_hit_rate"
    )
