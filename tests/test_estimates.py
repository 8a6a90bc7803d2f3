"""Check approximate aggregates against exact results, and evaluate models on held-out data."""

from collections import defaultdict
from datetime import date, timedelta
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import at, bag, create_df, run_sql
from tiffin.models import forecast, recommendations
from tiffin.models.deliveries import (
    DURATION_MODEL,
    LOW_RATING_MODEL,
    predict_durations,
    predict_low_ratings,
)
from tiffin.models.quality import get_metrics_table
from tiffin.models.segments import (
    FEATURES,
    SEGMENT_MODEL,
    compute_rfm_features,
    segment_customers,
)
from tiffin.queries.common import LAST_RUN, TODAY, load_sql, load_views
from tiffin.queries.reports import approx_active_customers, approx_delivery_percentiles
from tiffin.reports.sketches import find_frequent_products


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def views(spark, sample):
    return load_views(spark, sample)


@pytest.fixture(params=["sample", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def quality(warehouse, model):
    return warehouse.read(get_metrics_table(model)).first()


def test_approx_customer_counts_are_within_tolerance_at_every_cube_level(spark, folder):
    sql = f"""SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS month, count(DISTINCT user_id)
              FROM ({load_sql("flat_order_versions")}) WHERE (order_ts::VARCHAR || user_id || restaurant_id) IS NOT NULL
              GROUP BY CUBE (restaurant_id, month)"""
    exact = {
        (restaurant, month): count
        for restaurant, month, count in run_sql(folder, sql).fetchall()
    }
    rows = approx_active_customers(spark, folder).collect()
    estimates = {(row.restaurant_id, row.month): row.customers for row in rows}
    assert estimates == pytest.approx(exact, rel=0.05)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, folder):
    sql = """SELECT date_trunc('month', order_ts)::DATE, hour(order_ts),
                    list_sort(list((epoch_us(delivery_ts) - epoch_us(order_ts)) / 60e6))
             FROM (SELECT DISTINCT * FROM deliveries WHERE delivery_ts > order_ts) GROUP BY ALL"""
    exact = {
        (month, hour): minutes
        for month, hour, minutes in run_sql(folder, sql).fetchall()
    }
    rows = approx_delivery_percentiles(spark, folder).collect()
    assert bag(row[:3] for row in rows) == bag(
        (*key, len(minutes)) for key, minutes in exact.items()
    )
    for month, hour, count, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(floor((q - 0.005) * count), 1)
            max_rank = min(ceil((q + 0.005) * count) + 1, count)
            assert (
                exact[month, hour][min_rank - 1]
                <= estimate
                <= exact[month, hour][max_rank - 1]
            )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    product_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 999 = 1 THEN '' WHEN id % 2001 = 2 THEN 'rare'
                      ELSE string(id) END AS product_id"""
    lines_df = spark.range(0, total, numPartitions=5).selectExpr(product_expr)
    exact = dict(lines_df.groupBy("product_id").count().where("count > 1").collect())
    rows = find_frequent_products(lines_df).collect()
    assert {row.product_id for row in rows} == {"hot", ""}
    for row in rows:
        assert row.total_lines == total
        assert 0 <= row.estimated_lines - exact[row.product_id] <= 0.0005 * total


def test_duration_model_beats_median_baseline_on_holdout(warehouse, views):
    pdf = predict_durations(
        warehouse, views.sources["deliveries"], views.latest_orders, LAST_RUN
    ).toPandas()
    metrics = quality(warehouse, DURATION_MODEL.name)
    assert (pdf.predicted_minutes > 0).all() and pdf.delivery_id.is_unique
    assert metrics.model_error == pytest.approx(
        (pdf.actual_minutes - pdf.predicted_minutes).abs().mean()
    )
    assert metrics.model_error <= 0.7 * metrics.baseline_error


def test_low_rating_model_meets_auc_threshold_on_holdout(warehouse, views):
    rows = predict_low_ratings(
        warehouse, views.sources["deliveries"], LAST_RUN
    ).collect()
    pos_scores, neg_scores = [
        np.array([row.low_probability for row in rows if row.is_low is label])
        for label in (True, False)
    ]
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert all(0 < row.low_probability < 1 for row in rows)
    assert auc >= 0.8
    assert quality(warehouse, LOW_RATING_MODEL.name).area_under_roc == pytest.approx(
        auc, abs=0.002
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, warehouse, awkward_folder):
    views = load_views(spark, awkward_folder)
    deliveries_df = views.sources["deliveries"]
    is_train = F.expr(f"date(order_ts) < '{LAST_RUN}'")

    def get_duration_predictions(df):
        return bag(
            predict_durations(warehouse, df, views.latest_orders, LAST_RUN).drop(
                "actual_minutes"
            )
        )

    def get_rating_predictions(df):
        return bag(predict_low_ratings(warehouse, df, LAST_RUN).drop("is_low"))

    for predict, label_col in (
        (get_duration_predictions, "delivery_ts"),
        (get_rating_predictions, "rate"),
    ):
        assert predict(
            deliveries_df.withColumn(label_col, F.when(is_train, F.col(label_col)))
        ) == predict(deliveries_df)
        assert {
            prediction for _, prediction in predict(deliveries_df.where(~is_train))
        } == {None}


def test_forecast_beats_both_baselines(warehouse, views):
    pdf = forecast.forecast_orders(
        warehouse, views.latest_orders, date(2025, 1, 1)
    ).toPandas()
    metrics = quality(warehouse, forecast.MODEL_NAME)
    assert (pdf.groupby("restaurant_id").forecast_date.nunique() == 14).all()
    assert metrics.model_error == pytest.approx(
        ((pdf.actual_orders - pdf.predicted_orders) ** 2).mean()
    )
    assert metrics.model_error < 0.8 * min(metrics.zero_error, metrics.last_week_error)


def test_constant_history_gives_constant_forecast_regardless_of_later_orders(
    spark, warehouse
):
    orders = [
        ("steady", at("2025-01-01") - timedelta(days=days), "CLOSED")
        for days in range(1, 29)
    ] * 2
    orders += [
        (name, at("2025-01-02"), "CLOSED") for name in ("steady", "new", None)
    ] * 9
    orders += [("steady", None, "CLOSED")]
    orders_df = create_df(
        spark,
        "restaurant_id STRING, order_ts TIMESTAMP_NTZ, order_status STRING",
        orders,
    )
    forecast_df = forecast.forecast_orders(
        warehouse, orders_df, date(2025, 1, 1), days=2
    )
    assert bag(forecast_df) == bag(
        [("steady", date(2025, 1, 1), 0, 2.0), ("steady", date(2025, 1, 2), 9, 2.0)]
    )


def test_five_segments_explain_most_of_the_variance(warehouse, views, sample):
    segments_df = segment_customers(warehouse, compute_rfm_features(views.sales, TODAY))
    sql = f"""SELECT user_id, DATE '2025-01-15' - max(order_ts)::DATE, count(DISTINCT order_key), sum(total_sum)
              FROM ({load_sql("sold_lines")}) WHERE order_status = 'CLOSED' AND order_ts < '2025-01-15' GROUP BY 1"""
    assert bag(segments_df.drop("segment")) == bag(run_sql(sample, sql).fetchall())

    pdf = segments_df.toPandas()
    log_features = np.log1p(pdf[list(FEATURES)].astype(float).clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    within_cluster_sse = (
        ((scaled - scaled.groupby(pdf.segment).transform("mean")) ** 2).to_numpy().sum()
    )
    assert set(pdf.segment) == set(range(5))
    assert within_cluster_sse <= 0.35 * (scaled**2).to_numpy().sum()
    stored_means = dict(
        warehouse.read(SEGMENT_MODEL).select("feature", "mean").collect()
    )
    assert stored_means == pytest.approx(dict(log_features.mean()))


def test_customers_with_identical_features_share_a_segment(spark, warehouse):
    schema = "user_id STRING, recency_days INT, orders BIGINT, spent_sum DECIMAL(19,4)"
    features_df = create_df(spark, schema, [("a", 3, 1, -5), ("b", 3, 1, -5)])
    assert [
        row.segment for row in segment_customers(warehouse, features_df).collect()
    ] == [0, 0]


def test_recommendations_beat_popularity_baseline_without_holdout_leakage(
    warehouse, views
):
    rows = (
        recommendations.suggest_products(warehouse, views.payment_lines, LAST_RUN)
        .orderBy("position")
        .collect()
    )
    recs_by_user = defaultdict(list)
    train_users = set()
    holdout_purchases = defaultdict(set)
    for row in rows:
        recs_by_user[row.bonus_user_id].append(row)
    for line in views.payment_lines.collect():
        if line.event_ts.date() < LAST_RUN:
            train_users.add(line.bonus_user_id)
        elif line.bonus_user_id in recs_by_user:
            holdout_purchases[line.bonus_user_id].add(line.product_id)

    assert set(recs_by_user) == train_users
    for recs in recs_by_user.values():
        assert [row.position for row in recs] == [1, 2, 3, 4, 5] and len(
            {row.product_id for row in recs}
        ) == 5
        assert [row.score for row in recs] == sorted(
            (row.score for row in recs), reverse=True
        )
    hits = [
        any(row.product_id in purchased for row in recs_by_user[user])
        for user, purchased in holdout_purchases.items()
    ]
    metrics = quality(warehouse, recommendations.MODEL)
    assert metrics.model_hit_rate == pytest.approx(np.mean(hits))
    assert metrics.model_hit_rate > 1.2 * metrics.baseline_hit_rate

    train_df = views.payment_lines.where(f"date(event_ts) < '{LAST_RUN}'")
    assert bag(recommendations.suggest_products(warehouse, train_df, LAST_RUN)) == bag(
        rows
    )


def test_recommends_all_products_when_catalog_is_small(spark, warehouse):
    lines = [
        (1, "a", at("2024-01-01")),
        (2, "", at("1700-01-01")),
        (3, "later", at("2025-01-01")),
    ]
    lines_df = create_df(
        spark, "bonus_user_id BIGINT, product_id STRING, event_ts TIMESTAMP_NTZ", lines
    )
    recs_df = recommendations.suggest_products(warehouse, lines_df, LAST_RUN).drop(
        "score"
    )
    assert bag(recs_df) == bag([(1, 1, "a"), (1, 2, ""), (2, 1, "a"), (2, 2, "")])
