"""Materialize intermediate results in shared storage, where they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyfence.storage import files
from tallyfence.storage.parquet import COMPRESSION
from tallyfence.storage.settings import is_local, session_settings
from tallyfence.storage.sizes import memory_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Coalesce snapshots up to this size to one partition, so grouping and sorting need no shuffle.
_MAX_UNSHUFFLED_BYTES = 2 * 1024**2


class Snapshot(NamedTuple):
    """A checkpointed DataFrame and the metrics observed while writing it."""

    table: DataFrame
    num_rows: int
    num_bytes: int
    metrics: dict[str, Any]

    def derive(self, table: DataFrame) -> "Snapshot":
        """Return a copy with a derived ``table``, which must not add rows since size is reused."""
        return self._replace(table=table)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a folder of its own in the warehouse.
    """
    sc = spark.sparkContext if files.has_filesystem_access(spark) else None
    root = spark.conf.get(CHECKPOINT_SETTING, None) or (sc and sc.getCheckpointDir())
    if not root:
        if not (sc and is_local(spark)):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _create_temp_folder(
            spark, spark.conf.get("spark.sql.warehouse.dir"), "checkpoints"
        )
    if sc and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temp directory under the checkpoint root, deleted when the application exits.

    Sessions without file system access, such as remote sessions, do not clean it up.
    """
    return _create_temp_folder(spark, checkpoint_root(spark), label)


@contextmanager
def brief_scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like :func:`scratch_folder`, but delete the directory when the ``with`` block exits."""
    folder = files.ManagedFolder(spark, checkpoint_root(spark), f"tallyfence-{label}")
    try:
        yield folder.path
    finally:
        folder.remove()


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so later scans benefit from column pruning.

    Writes to ``folder``, which must be empty, or to a new :func:`scratch_folder` by default.
    """
    spark = rows.sparkSession
    path = files.join_path(folder or scratch_folder(spark, "table"), "rows")
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame, keep: bool = False) -> Iterator[DataFrame]:
    """Persist rows to executor disk for reuse in a block, preserving partitioning and order.

    Lineage is retained, so Spark recomputes partitions after executor loss. With ``keep``, the rows
    stay persisted after a successful exit, until the session's cache is cleared.
    """
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(rows.sparkSession, coalesce_conf):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    except BaseException:
        rows.unpersist()
        raise
    if not keep:
        rows.unpersist()


def snapshot(table: DataFrame, **metrics: Column) -> Snapshot:
    """Checkpoint a summary, collecting its size and the given metrics in the same pass.

    All downstream reads see the same rows, even if the summary came from a sample or a sketch.
    """
    checkpoint_root(table.sparkSession)
    return _materialize_with_metrics(table, metrics, keep=lambda df: df.checkpoint())


def large_snapshot(table: DataFrame, **metrics: Column) -> Snapshot:
    """Like :func:`snapshot`, but use compressed Parquet for tables that scale with the ledger."""
    return _materialize_with_metrics(table, metrics, keep=store)


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    if not files.has_filesystem_access(spark):
        return files.unique_child_path(parent, f"tallyfence-{label}")
    folder = files.ManagedFolder(spark, parent, f"tallyfence-{label}")
    folder.remove_at_exit()
    return folder.path


def _materialize_with_metrics(
    table: DataFrame, metrics: dict[str, Column], keep: Callable[[DataFrame], DataFrame]
) -> Snapshot:
    observation = Observation()
    aggregates = {"num_rows": count("*"), "num_bytes": memory_bytes(table), **metrics}
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = keep(table.observe(observation, *metric_columns))
    metric_values = dict(observation.get)
    num_rows = metric_values.pop("num_rows")
    num_bytes = metric_values.pop("num_bytes")
    if num_bytes <= _MAX_UNSHUFFLED_BYTES:
        materialized_df = materialized_df.coalesce(1)
    return Snapshot(materialized_df, num_rows, num_bytes, metric_values)
