"""Detection of linked customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.graph import connected_components, build_shared_value_edges
from tiffin.operators.lookups import lookup
from tiffin.session import materialize


def find_linked_accounts(
    user_docs: DataFrame, latest_orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Group customers linked by a shared login or delivery address, directly or transitively.

    Values are trimmed and lowercased before comparison. The group id is the smallest customer id in the group.
    """
    users = user_docs.selectExpr("_id AS user_id").distinct()
    logins = user_docs.selectExpr("_id AS user_id", "'login' AS kind", "login AS value")
    user_orders = lookup(
        latest_orders.selectExpr("order_key AS order_id", "user_id"),
        users,
        ["user_id"],
        "left_semi",
    )
    user_deliveries = lookup(deliveries, user_orders, ["order_id"], "inner")
    addresses = user_deliveries.selectExpr(
        "user_id", "'address' AS kind", "address AS value"
    )
    identifiers = (
        logins.union(addresses)
        .withColumn("value", F.lower(F.trim("value")))
        .filter("value <> ''")
        .distinct()
    )

    components = connected_components(
        build_shared_value_edges(materialize(identifiers), "user_id", ["kind", "value"])
    )
    group_sizes = components.groupBy(F.col("parent").alias("group_id")).agg(
        F.expr("count(*) + 1 AS group_size")
    )
    user_components = users.join(components, F.expr("user_id = node"), "left")
    user_groups = lookup(
        user_components.selectExpr("user_id", "coalesce(parent, user_id) AS group_id"),
        group_sizes,
        ["group_id"],
    )
    return user_groups.selectExpr(
        "user_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )
