"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterable
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from quadmart.runtime.folders import Folder, TemporaryFolder
from quadmart.runtime.parts import write_partitioned


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="quadmart-")


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target``, defaulting to a new path on shared storage."""
    return str(target) if target else f"{get_shared_folder(spark)}/output-{uuid4().hex}"


class Scratch:
    """A private temporary folder for the intermediate tables of one unit of work.

    When used as a context manager, the folder is deleted on exit. Otherwise it remains until
    Spark exits, which is required when a returned DataFrame still reads from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet to truncate lineage and give Spark a known size."""
        path = f"{self._folder.uri}/{uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_apart(
        self, rows: DataFrame, partition_expr: Column, partition_values: Iterable[str]
    ) -> list[DataFrame]:
        """Materialize ``rows`` split by ``partition_expr``, one DataFrame per partition value."""
        folder = Folder(self._spark, f"{self._folder.uri}/{uuid4().hex}")
        paths = write_partitioned(rows, partition_expr, partition_values, folder)
        return [
            self._spark.read.schema(rows.schema).parquet(path)
            for path in paths.values()
        ]

    def keep_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` and also return the aggregate metrics observed during the write."""
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return self.keep(rows.observe(observation, *metric_exprs)), observation.get

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and also return the row count."""
        materialized, metrics = self.keep_measured(rows, count=count("*"))
        return materialized, metrics["count"]

    def clear(self) -> None:
        """Delete all tables materialized so far."""
        self._folder.remove()
        self._folder = TemporaryFolder(self._spark, get_shared_folder(self._spark))

    def close(self) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to avoid recomputation on reuse."""
    return Scratch(rows.sparkSession).keep(rows)
