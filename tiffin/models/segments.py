"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.pay import sum_amount
from tiffin.functions.times import day, timestamp_literal
from tiffin.plans.orders import is_closed
from tiffin.session import materialize
from tiffin.storage.warehouse import Table, Warehouse

SEGMENT_MODEL = Table("models", "customer_segments", ("feature",))
FEATURES = ("recency_days", "orders", "spent_sum")
SEED = 1


def compute_rfm_features(sales: DataFrame, today: date) -> DataFrame:
    """Compute recency, order count and total spend per customer from closed orders before ``today``."""
    return (
        sales.filter(is_closed() & (F.col("order_ts") < timestamp_literal(today)))
        .groupBy("user_id")
        .agg(
            F.datediff(day(today), F.max("order_ts")).alias("recency_days"),
            F.count_distinct("order_key").alias("orders"),
            sum_amount("total_sum").alias("spent_sum"),
        )
    )


def segment_customers(
    warehouse: Warehouse, rfm_df: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``compute_rfm_features``, fitted on standardised log features.

    The stored model has one row per feature: its mean, its standard deviation and each segment's centroid.
    """
    rfm_df = materialize(rfm_df)
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in FEATURES]
    means, stddevs = rfm_df.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if means[0] is None:
        return rfm_df.withColumn("segment", F.lit(0))

    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = rfm_df.withColumn("point", array_to_vector(F.array(*scaled)))
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        featuresCol="point",
        predictionCol="segment",
        solver="row",
        maxIter=30,
        tol=0.005,
    )
    model = kmeans.setSeed(SEED).fit(features_df)

    centroids = np.transpose(model.clusterCenters()).tolist()
    summary = pa.table(
        {"feature": FEATURES, "mean": means, "deviation": stddevs, "centres": centroids}
    )
    warehouse.store(SEGMENT_MODEL, warehouse.spark.createDataFrame(summary))
    return model.transform(features_df).select(
        *rfm_df.columns, F.col("segment").alias("segment", metadata={})
    )
