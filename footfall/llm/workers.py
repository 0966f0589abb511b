"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from footfall.sinks.scratch import get_checkpoint_dir

# A task's working memory is a small multiple of this, or of its longest text.
MAX_SLICE_BYTES = 2**20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

_SHIP_LOCK = threading.Lock()
_SHIPPED_APP_IDS: set[str] = set()


def apply_batch_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    rows: int = 4096,
) -> Column:
    """Apply ``batch_fn`` to a column as an Arrow UDF, in batches of at most ``rows`` values."""
    ship_library(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(batch_fn, split_batches(batches, rows))

    # Marking the UDF nondeterministic stops the optimiser from copying it into filters and evaluating it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def sum_count_vectors(
    rows: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute a count vector of length ``size`` per partition with ``count_fn`` and return the element-wise sum."""
    ship_library(rows.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_fn(split_batches(batches))
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "index": nonzero_indices,
                "count": counts[nonzero_indices].astype(np.int64),
            }
        )

    totals = (
        rows.mapInArrow(count_partition, "index long, count long")
        .groupBy("index")
        .sum("count")
        .toArrow()
    )
    vector = np.zeros(size, np.int64)
    vector[totals[0].to_numpy()] = totals[1].to_numpy()
    return vector


def split_batches(batches: Iterable[Batch], rows: int = 4096) -> Iterator[Batch]:
    """Recursively halve batches until each has at most ``rows`` rows and ``MAX_SLICE_BYTES``, or is a single row."""
    for batch in batches:
        if len(batch) > 1 and (len(batch) > rows or batch.nbytes > MAX_SLICE_BYTES):
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], rows
            )
        elif len(batch):
            yield batch


def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors once per application, unless it was loaded from an archive."""
    package_dir = Path(__file__).parents[1]
    with _SHIP_LOCK:
        if (
            spark.sparkContext.applicationId in _SHIPPED_APP_IDS
            or not package_dir.is_dir()
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        archive_path = (
            get_checkpoint_dir(spark) / f"footfall-library-{uuid.uuid4().hex}.zip"
        )
        archive_path.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri())
        _SHIPPED_APP_IDS.add(spark.sparkContext.applicationId)
