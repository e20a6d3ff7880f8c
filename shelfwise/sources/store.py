"""Versioned outputs at fixed paths, replaced atomically on rerun and readable by any Parquet reader.

A single-table output is stored directly at its path. A multi-table output has one subdirectory per table::

    interactions/part-...parquet
    interactions/_manifest.json
    model_rank10_reg0.01/{users,books}/part-...parquet
    model_rank10_reg0.01/_manifest.json

A new version is staged in a hidden sibling directory and renamed into place once complete. As a result, an interrupted
job leaves the previous output readable, related tables are committed together, and a job can read the output it is
overwriting. The replaced version is archived in the hidden directory rather than deleted. Each output supports one
writer at a time and requires a file system with atomic directory renames.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.session import run_concurrently
from shelfwise.sources import files

MAIN_TABLE = "rows"

_MANIFEST = "_manifest.json"

Settings = Mapping[str, Any]


@dataclass(frozen=True)
class Version:
    """A committed version of an output, uniquely identified by ``token``."""

    spark: SparkSession
    folder: str
    token: str
    settings: Settings
    schemas: Mapping[str, Any]

    def table(self, name: str = MAIN_TABLE) -> DataFrame:
        """Read one of the version's tables."""
        schema = StructType.fromJson(self.schemas[name])
        table_path = (
            self.folder
            if list(self.schemas) == [MAIN_TABLE]
            else f"{self.folder}/{name}"
        )
        return self.spark.read.schema(schema).parquet(table_path).select(*schema.names)


class StagedVersion:
    """An uncommitted version of an output, invisible to readers until ``commit``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._token = uuid.uuid4().hex
        _promote_pending_version(spark, self._path)
        if get_current_version(
            spark, self._path
        ) is None and files.is_file_or_nonempty_dir(spark, self._path):
            raise FileExistsError(
                f"{path} was not written by this library, and is not replaced"
            )
        self.folder = f"{_versions_dir(self._path)}/draft-{self._token}"
        self._schemas: dict[str, Any] = {}

    def write(
        self, df: DataFrame, name: str = MAIN_TABLE, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage a table and read it back. The returned DataFrame is valid only until the commit."""
        table_path = f"{self.folder}/{name}"
        df.write.parquet(table_path, partitionBy=list(partition_by) or None)
        self._schemas[name] = df.schema.jsonValue()
        return (
            self._spark.read.schema(df.schema).parquet(table_path).select(*df.columns)
        )

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Stage several independent tables concurrently using ``write``."""
        return run_concurrently(
            self._spark, lambda name: self.write(tables[name], name), tables
        )

    def commit(self, settings: Settings | None = None) -> Version:
        """Make this the current version, recording the settings that produced it."""
        manifest = {
            "token": self._token,
            "settings": dict(settings or {}),
            "schemas": self._schemas,
        }
        staged_dir = (
            f"{self.folder}/{MAIN_TABLE}"
            if list(self._schemas) == [MAIN_TABLE]
            else self.folder
        )
        files.create_text(
            self._spark, f"{staged_dir}/{_MANIFEST}", json.dumps(manifest)
        )
        files.move(self._spark, staged_dir, f"{_versions_dir(self._path)}/next")
        _promote_pending_version(self._spark, self._path)
        return Version(self._spark, self._path, **manifest)


def publish(
    df: DataFrame,
    path: str,
    settings: Settings | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the output at ``path`` with a single table and read it back."""
    staged_version = StagedVersion(df.sparkSession, path)
    staged_version.write(df, partition_by=partition_by)
    return staged_version.commit(settings).table()


def get_current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the current version at ``path``, if any, first completing a commit interrupted between its two renames."""
    path = str(path).rstrip("/")
    if not files.exists(spark, path):
        _move_pending_version(spark, path)
    if not files.exists(spark, f"{path}/{_MANIFEST}"):
        return None
    return Version(
        spark, path, **json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
    )


def require_current_version(spark: SparkSession, path: str) -> Version:
    """Return the current version at ``path``, or raise ``FileNotFoundError`` if there is none."""
    version = get_current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished output at {path}")
    return version


def is_up_to_date(spark: SparkSession, path: str, settings: Settings) -> bool:
    """Return whether the output was produced with exactly these settings and can be reused on restart."""
    version = get_current_version(spark, path)
    return version is not None and version.settings == json.loads(json.dumps(settings))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the main table at ``path``, falling back to plain Parquet for data written by other tools."""
    version = get_current_version(spark, path)
    return version.table() if version else spark.read.parquet(path)


def get_change_token(spark: SparkSession, path: str) -> str:
    """Return a token that changes whenever the output, table or raw files at ``path`` change."""
    version = get_current_version(spark, path)
    return version.token if version else files.fingerprint(spark, path)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List the hidden directories of the output's superseded versions, for a retention policy to expire."""
    return files.list_matching_paths(
        spark, _versions_dir(str(path).rstrip("/")), "replaced-*"
    )


def _versions_dir(path: str) -> str:
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}_versions/{name}"


def _promote_pending_version(spark: SparkSession, path: str) -> None:
    """Replace the current version with the pending committed version, if there is one."""
    if files.exists(spark, path) and files.exists(spark, f"{_versions_dir(path)}/next"):
        files.move(spark, path, f"{_versions_dir(path)}/replaced-{uuid.uuid4().hex}")
    _move_pending_version(spark, path)


def _move_pending_version(spark: SparkSession, path: str) -> None:
    if files.exists(spark, f"{_versions_dir(path)}/next"):
        files.move(spark, f"{_versions_dir(path)}/next", path)
