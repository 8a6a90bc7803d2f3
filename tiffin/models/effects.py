"""An additive model with one effect per value of each factor, such as per courier or per restaurant.

Effects are stored as tables, each fitted with one aggregation and applied with one join. Factors can
therefore have any cardinality, unlike with a weight vector that has to fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lookups import lookup
from tiffin.storage.warehouse import Table, TableReader, Warehouse


@dataclass(frozen=True)
class EffectsModel:
    """An additive model defined by two SQL aggregate expressions.

    ``intercept`` aggregates ``label``; ``effect`` aggregates ``label`` and the running ``score``.
    """

    name: str
    factors: tuple[str, ...]
    intercept: str
    effect: str

    def fit(self, warehouse: Warehouse, training: DataFrame) -> None:
        """Fit each factor to the residuals of the previous ones, and store the model."""
        with warehouse.load(self.name) as load:
            load.replace(
                self._table("intercept"),
                training.selectExpr(f"double({self.intercept}) AS intercept"),
            )
            scored = self._with_intercept(load, training)
            # Round to six decimals to hide floating-point noise from nondeterministic summation order.
            effect = F.expr(f"round({self.effect}, 6) AS effect")
            for factor in self.factors:
                load.replace(self._table(factor), scored.groupBy(factor).agg(effect))
                scored = self._add_effect(load, scored, factor)

    def score(self, reader: TableReader, df: DataFrame) -> DataFrame:
        """Add a ``score`` column using the stored model.

        Null or unseen factor values have no effect. A model trained on no data scores null.
        """
        scored = self._with_intercept(reader, df)
        for factor in self.factors:
            scored = self._add_effect(reader, scored, factor)
        return scored

    def _with_intercept(self, reader: TableReader, df: DataFrame) -> DataFrame:
        intercept = F.lit(reader.read(self._table("intercept")).first().intercept).cast(
            "double"
        )
        return df.withColumns({"intercept": intercept, "score": intercept})

    def _add_effect(
        self, reader: TableReader, scored: DataFrame, factor: str
    ) -> DataFrame:
        joined = lookup(scored, reader.read(self._table(factor)), [factor])
        return joined.withColumn("score", F.expr("score + coalesce(effect, 0)")).drop(
            "effect"
        )

    def _table(self, suffix: str) -> Table:
        return Table("models", f"{self.name}_{suffix}")
