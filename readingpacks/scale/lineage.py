"""Checkpointing and staging of intermediate results, so that they survive executor loss."""

import tempfile
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from readingpacks.sources.filesystem import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="readingpacks-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_app_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(Location(spark, get_checkpoint_dir(spark)))


def new_temp_path(spark: SparkSession) -> str:
    """Return an unused path in the checkpoint directory."""
    return _get_app_folder(spark).path


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that it can eliminate joins and unions with it."""
    fields = StructType.fromDDL(schema)
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and collect ``aggregates`` as observed metrics in the same pass.

    A retried task may be counted twice, so sums and counts may guide execution but must not appear in a job's output.
    """
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, observation.get


def _write_and_reload(
    df: DataFrame, path: str, partition_by: tuple[str, ...]
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_to_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the checkpoint directory, retained until the application exits.

    This has more startup overhead than a checkpoint, but text takes a fraction of the space, reads benefit from column
    and partition pruning, and the optimizer sees the actual size instead of an estimate from the upstream plan.
    """
    folder = _get_app_folder(df.sparkSession)
    staged = _write_and_reload(df, folder.path, partition_by)
    folder.remove_at_exit()
    return staged


class ScratchSpace:
    """Context manager for temporary storage in the checkpoint directory, deleted on exit.

    Use :func:`stage_to_parquet` for results that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._root = _get_app_folder(spark)
        self._numbers = count(1)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._root.remove()

    def folder(self) -> str:
        """Return an unused path in this scratch space."""
        return (self._root / str(next(self._numbers))).path

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as a Parquet table in this scratch space."""
        return _write_and_reload(df, self.folder(), partition_by)
