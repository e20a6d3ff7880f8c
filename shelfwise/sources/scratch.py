"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor, and tells the optimizer its true size.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.files import ManagedDirectory

_scratch_roots: dict[str, ManagedDirectory] = {}
_scratch_roots_lock = threading.Lock()

# Directory of the current thread's innermost active ``temporary_scratch`` context.
_temp_scratch_dir: ContextVar[ManagedDirectory | None] = ContextVar(
    "temporary scratch", default=None
)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of that setting's previous values, one per active ``releasing_shuffles`` context, oldest first.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch directory."""
    base_dir = get_checkpoint_dir(spark).rstrip("/")
    with _scratch_roots_lock:
        if base_dir not in _scratch_roots:
            _scratch_roots[base_dir] = ManagedDirectory(
                spark, f"{base_dir}/shelfwise-{uuid.uuid4().hex}"
            )
        return f"{(_temp_scratch_dir.get() or _scratch_roots[base_dir]).path}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the context. Results must be stored elsewhere."""
    temp_dir = ManagedDirectory(spark, new_scratch_path(spark, "step"))
    token = _temp_scratch_dir.set(temp_dir)
    try:
        yield
    finally:
        _temp_scratch_dir.reset(token)
        temp_dir.remove()


def remove_scratch() -> None:
    """Delete this run's scratch directory. Call only when the run's DataFrames are no longer needed."""
    with _scratch_roots_lock:
        while _scratch_roots:
            _scratch_roots.popitem()[1].remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query, limiting a job's peak disk usage to that of its largest step.

    Otherwise the files remain until a later garbage collection. The last thread to exit restores the session setting.
    """
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, cleaning up its shuffle files."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, prefix), partition_by)


class RollingCheckpoint:
    """Checkpointed state for iterative jobs. Only the latest checkpoint is kept, bounding plan size and disk usage."""

    def __init__(self, label: str, partition_by: str | None = None):
        self._label = label
        self._partition_by = partition_by
        self._newest: ManagedDirectory | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write a new checkpoint, which may be derived from the previous one, then delete the previous one."""
        spark = df.sparkSession
        checkpoint_dir = ManagedDirectory(spark, new_scratch_path(spark, self._label))
        checkpointed_df = _write_and_read(
            df, f"{checkpoint_dir.path}/rows", self._partition_by
        )
        self.remove()
        self._newest = checkpoint_dir
        return checkpointed_df

    def remove(self) -> None:
        """Delete the latest checkpoint. Call only when it has no remaining readers."""
        if self._newest:
            self._newest.remove()
        self._newest = None


def _write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
