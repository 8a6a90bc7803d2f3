"""Integrity checks that replace database constraints: primary keys, foreign keys and non-overlapping versions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.history import PersistFn, find_overlapping_versions
from tiffin.operators.pruning import prune_for_join
from tiffin.plans import tables
from tiffin.session import materialize
from tiffin.storage.manifest import DataFolder
from tiffin.storage.warehouse import LoadTransaction, Table, Warehouse

KEYED_TABLES = (
    tables.STG_BONUS_USERS,
    tables.DIM_USERS,
    tables.DIM_RESTAURANTS,
    tables.DIM_PRODUCTS,
    tables.DIM_TIMESTAMPS,
    tables.DIM_COURIERS,
    tables.DIM_ORDERS,
    tables.FACT_SALES,
)

# Child table -> {foreign key column: parent table whose id it references}.
FOREIGN_KEYS = {
    tables.DIM_ORDERS: {
        "user_sk": tables.DIM_USERS,
        "restaurant_sk": tables.DIM_RESTAURANTS,
        "timestamp_sk": tables.DIM_TIMESTAMPS,
        "courier_sk": tables.DIM_COURIERS,
    },
    tables.FACT_SALES: {
        "order_sk": tables.DIM_ORDERS,
        "product_sk": tables.DIM_PRODUCTS,
    },
}


class IntegrityError(Exception):
    """Raised when stored or incoming rows violate a warehouse constraint."""


def check_no_overlaps(
    versions: DataFrame, keys: Sequence[str], persist: PersistFn = materialize
) -> None:
    """Raise if two versions of the same key have overlapping validity intervals."""
    example = find_overlapping_versions(versions, keys, persist).first()
    if example:
        raise IntegrityError(f"versions overlap, for example {example}")


def check_own_rows(load: LoadTransaction, table: Table) -> None:
    """Raise if a row about to be published violates a constraint. Call this from the job that loads ``table``."""
    _run_checks(_rules(load, table, load.catch_up(table)))


def check_warehouse(warehouse: Warehouse) -> None:
    """Raise if a row that has passed no check yet has a repeated or null key, or points to no row."""
    with warehouse.load("integrity_check") as load:
        _run_checks(build_pending_checks(warehouse, load))


def build_pending_checks(
    warehouse: Warehouse, load: LoadTransaction
) -> dict[str, DataFrame]:
    """Return the key references for each constraint that unchecked rows could violate, keyed by error message.

    Every check has the same form: each referenced key value must belong to exactly one row. Previously stored rows
    only affect the result if they share a key value with a new row.
    """
    checks = {}
    for table in KEYED_TABLES:
        last_checked_write = warehouse.progress(table.name).seen.get(table.name, 0)
        unchecked = [
            folder
            for folder in load.catch_up(table)
            if folder.write_no > last_checked_write
        ]
        checks |= _rules(load, table, unchecked)
    return checks


def _rules(
    load: LoadTransaction, table: Table, folders: Sequence[DataFolder]
) -> dict[str, DataFrame]:
    unchecked = {folder for folder in folders if not folder.retracts}
    if not unchecked:
        return {}
    new_rows = load.read_folders(table, folders)
    periods = {folder.period for folder in unchecked}
    prior_folders = [
        folder
        for folder in load.folders(table)
        if folder.period in periods and folder not in unchecked
    ]
    candidates = (
        new_rows.union(
            prune_for_join(load.read_folders(table, prior_folders), new_rows, table.key)
        )
        if prior_folders
        else new_rows
    )
    checks = {
        f"{table.name} has a repeated or null key": _hash_key_references(
            candidates, table.key, holders=1
        )
    }
    for column, parent in FOREIGN_KEYS.get(table, {}).items():
        foreign_keys = new_rows.selectExpr(f"{column} AS id").dropna()
        # A date-partitioned parent row has the same date as its child, so only the same partitions need to be read.
        parent_ids = prune_for_join(
            load.read(parent, periods if parent.dated_by else None),
            foreign_keys,
            ["id"],
        )
        references = _hash_key_references(foreign_keys, ["id"], holders=0).union(
            _hash_key_references(parent_ids, ["id"], holders=1)
        )
        checks[f"{table.name}.{column} does not resolve"] = references
    return checks


def _run_checks(checks: dict[str, DataFrame]) -> None:
    """Evaluate all checks in a single Spark job and raise if any fail."""
    if not checks:
        return
    numbered_checks = [
        references.withColumn("rule_no", F.lit(rule_no))
        for rule_no, references in enumerate(checks.values())
    ]
    key_counts = (
        reduce(DataFrame.union, numbered_checks)
        .groupBy("rule_no", "high", "low")
        .agg(F.sum("holders").alias("holders"), F.count("*").alias("rows"))
    )
    violations = (
        key_counts.filter("holders <> 1 OR high IS NULL")
        .groupBy("rule_no")
        .agg(F.sum("rows"))
    )
    failures = [
        f"{list(checks)[rule_no]}: {row_count} rows"
        for rule_no, row_count in violations.collect()
    ]
    if failures:
        raise IntegrityError("; ".join(sorted(failures)))


def _hash_key_references(
    df: DataFrame, key_cols: Sequence[str], holders: int
) -> DataFrame:
    """Hash each row's key into the two halves of a 128-bit hash, which is much cheaper to group by than strings.

    ``high`` is null if any key column is null. ``holders`` is 1 for rows that own the key and 0 for foreign keys.
    """
    key_list = ", ".join(key_cols)
    has_null = " OR ".join(f"{name} IS NULL" for name in key_cols)
    return df.selectExpr(
        f"IF({has_null}, NULL, xxhash64(1, {key_list})) AS high",
        f"xxhash64(2, {key_list}) AS low",
        f"{holders} AS holders",
    )
