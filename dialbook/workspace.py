"""Working directories and lineage truncation on shared storage that survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from dialbook.session import fits_broadcast, shuffle_partitions
from dialbook.sources.files import ScratchFolder
from dialbook.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_stage_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_step_folders: ContextVar[list[ScratchFolder]] = ContextVar("step_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without one; it gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or temporary_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def temporary_folder(master: str) -> str:
    """Create a local temporary directory that is removed when the process exits.

    :raises RuntimeError: on a cluster, where executors could not read the directory.
    """
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="dialbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/dialbook-{spark.sparkContext.applicationId}"


def output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared directory."""
    return output_dir or new_folder(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and save it to a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet staging table under the shared directory.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    folder = ScratchFolder(
        df.sparkSession, f"{_application_folder(df.sparkSession)}/stage-"
    )
    _step_folders.get([]).append(folder)
    staged_df = write_table(df, folder.path)
    _stage_folders[staged_df] = folder
    return staged_df


def release(staged_df: DataFrame) -> None:
    """Delete the files of a table returned by :func:`stage`. It must no longer be in use."""
    _stage_folders.pop(staged_df).remove()


def restage(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Stage the next iteration's state, then release the ``previous_df`` it was derived from."""
    staged_df = stage(df)
    release(previous_df)
    return staged_df


@contextmanager
def step() -> Iterator[None]:
    """Delete all tables staged in this context on exit. Results must be written elsewhere."""
    token = _step_folders.set(folders := [])
    try:
        yield
    finally:
        _step_folders.reset(token)
        for folder in folders:
            folder.remove()


def stage_if_large(summary: DataFrame) -> DataFrame:
    """Stage ``summary`` for accurate size statistics, unless it is already broadcastable.

    Spark estimates an aggregate's size from its input, and would otherwise shuffle a whole table
    to join it with a few rows of department totals.
    """
    return summary if fits_broadcast(summary) else stage(summary)


def persist_by_key(df: DataFrame, key: str) -> DataFrame:
    """Persist ``df`` partitioned and sorted by ``key``, so joins on it shuffle only the other side.

    The data stays on the executors' disks until it is unpersisted. Like shuffle files, it is
    recomputed if an executor is lost.

    :param df: must not have a hot key.
    """
    partitioned = df.repartition(shuffle_partitions(df.sparkSession), key)
    return partitioned.sortWithinPartitions(key).persist(StorageLevel.DISK_ONLY)
