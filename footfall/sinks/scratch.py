"""Storage for intermediate results, either cached or written to the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.sinks.files import Location


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
        path = context.getCheckpointDir()
    return Location(spark, path)


def new_scratch_dir(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path under the checkpoint directory."""
    return get_checkpoint_dir(spark) / f"footfall-{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output location: ``output_dir`` if given, otherwise a new scratch directory."""
    return (
        Location(spark, output_dir) if output_dir else new_scratch_dir(spark, "output")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. It is recomputed if an executor is lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Scratch:
    """Manages one run's intermediate tables. On exit, deletes all except those marked with :meth:`result`.

    Writing a table truncates its lineage and survives executor loss. It also gives Spark accurate size
    statistics for deciding whether to use a broadcast join.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark, self._purpose = spark, purpose
        self._saved: list[tuple[DataFrame, Location]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.keep_only()

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame in a new scratch directory and read it back."""
        location = new_scratch_dir(self._spark, self._purpose)
        saved_df = location.write_table(rows)
        self._saved.append((saved_df, location))
        return saved_df

    def save_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize a DataFrame and compute aggregate metrics in the same pass."""
        observation = Observation()
        saved_df = self.save(
            rows.observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            )
        )
        return saved_df, observation.get

    def result(self, df: DataFrame) -> DataFrame:
        """Permanently exclude a saved table from cleanup because the caller's result depends on it."""
        self._saved = [
            (saved_df, location)
            for saved_df, location in self._saved
            if saved_df is not df
        ]
        return df

    def keep_only(self, *dfs_to_keep: DataFrame) -> None:
        """Delete all tracked scratch tables except ``dfs_to_keep``."""
        retained = []
        for saved_df, location in self._saved:
            if any(saved_df is df for df in dfs_to_keep):
                retained.append((saved_df, location))
            else:
                file_system, path = location.hadoop_path()
                file_system.delete(path, True)
        self._saved = retained
