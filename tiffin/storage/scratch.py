"""Job-scoped temporary storage for intermediate results."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import materialize, make_scratch_path
from tiffin.storage.files import FileStore


class Scratch(FileStore):
    """A unique temporary directory in shared scratch space that is deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, make_scratch_path(spark, "job"))

    def hold(self, df: DataFrame, codec: str | None = None) -> DataFrame:
        """Materialize ``df`` for reuse within the ``with`` block."""
        return materialize(df, self.url(uuid4().hex), codec)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._path_type(self.root), True)
