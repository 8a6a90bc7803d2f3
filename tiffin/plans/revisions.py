"""Find stored rows whose as-of lookup may resolve to a different version after a dimension's history is revised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.history import find_revised_keys
from tiffin.operators.lookups import lookup
from tiffin.operators.pruning import prune_for_join
from tiffin.plans.menus import VersionedDimension
from tiffin.storage.warehouse import LoadTransaction, Table


def find_rows_to_rebind(
    load: LoadTransaction,
    table: Table,
    dimension: VersionedDimension,
    changes: DataFrame,
) -> DataFrame:
    """Return the rows at or after a revision of their dimension key, from a table partitioned by ``order_ts``.

    New versions normally start after all stored orders, in which case no stored partition is read.
    """
    revisions = load.hold(
        find_revised_keys(load.read(dimension.table), changes, dimension.keys)
    )
    earliest_date = revisions.agg(F.min(F.col("since").cast("date"))).first()[0]
    if earliest_date is None:
        return load.read(table, days=())
    candidates = prune_for_join(
        load.read(table, load.periods(table, earliest_date)), revisions, dimension.keys
    )
    return (
        lookup(candidates, revisions, dimension.keys, "inner")
        .filter("order_ts >= since")
        .selectExpr(*candidates.columns)
    )
