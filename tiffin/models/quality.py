"""Storage for model predictions and evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from tiffin.storage.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


def get_metrics_table(model_name: str) -> Table:
    """Return the single-row table that holds a model's latest evaluation metrics."""
    return Table("models", f"{model_name}_quality")


def store_predictions(
    warehouse: Warehouse, model_name: str, predictions: DataFrame
) -> DataFrame:
    """Store a model's predictions and return the stored DataFrame."""
    return warehouse.store(Table("models", f"{model_name}_predictions"), predictions)


def report_metrics(warehouse: Warehouse, model_name: str, measures: DataFrame) -> None:
    """Store and log one row of evaluation metrics."""
    logger.info(
        "%s: %s",
        model_name,
        warehouse.store(get_metrics_table(model_name), measures).first().asDict(),
    )
