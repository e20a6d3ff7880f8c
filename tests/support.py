"""Helpers for building test data directories, reading them without Spark, and comparing results."""

import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.operators.model import FactorModel
from shelfwise.plans import evaluation_sql
from shelfwise.sources.catalog import SCHEMAS, table_path


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert tuples to an Arrow table using the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Create a data directory with each table split round-robin into three Parquet files. Omitted tables are empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        Path(table_path(output_dir, name)).mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                to_arrow_table(name, rows[part::3]),
                f"{table_path(output_dir, name)}/part-{part}.parquet",
            )
    return str(output_dir)


def write_shuffled_copy(data_dir: str, output_dir: Path) -> str:
    """Copy a data directory, reordering each table's rows and redistributing them across files."""
    tables = {}
    for name in SCHEMAS:
        rows = [
            tuple(row.values())
            for row in pq.read_table(table_path(data_dir, name)).to_pylist()
        ]
        tables[name] = [
            rows[i] for i in np.random.default_rng(1).permutation(len(rows))
        ]
    return write_tables(output_dir, **tables)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(sql))


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def load_training_ratings(data_dir: str) -> pd.DataFrame:
    sql = "SELECT user_id, book_id, rating FROM interactions WHERE rating > 0 AND user_id NOTNULL AND book_id NOTNULL"
    return sql_to_pandas(data_dir, sql)


def to_feature_matrix(df: pd.DataFrame, id_col: str = "id") -> pd.DataFrame:
    """Convert the ``features`` column to a double-precision matrix indexed by ascending id."""
    return pd.DataFrame(
        np.array(df.features.tolist(), dtype=float), index=df[id_col].to_numpy()
    ).sort_index()


def load_factors(data_dir: str, side: str) -> pd.DataFrame:
    return to_feature_matrix(sql_to_pandas(data_dir, f"FROM {side}_factors"))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect and sort rows, excluding floats and lists from the sort key so rounding errors cannot affect order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr(
            [value for value in row if not isinstance(value, float | list)]
        ),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the SQL result."""
    expected = run_sql(data_dir, sql)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(actual, expected)


def get_outputs_written_by(action, workspace: Path) -> set[str]:
    """Run ``action`` and return the names of the workspace outputs it creates or overwrites."""

    def get_versions() -> set[tuple[str, str]]:
        manifests = (
            path
            for path in workspace.rglob("_manifest.json")
            if "_versions" not in path.parts
        )
        return {
            (path.parent.name, json.loads(path.read_text())["token"])
            for path in manifests
        }

    before = get_versions()
    action()
    return {name for name, _ in get_versions() - before}


def compute_metrics_in_sql(
    model: FactorModel, heldout: list[tuple], output_dir: Path
) -> dict[str, dict]:
    """Compute a model's per-panel metrics on the held-out rows using DuckDB."""
    factors = {
        "user_factors": sorted_rows(model.users),
        "book_factors": sorted_rows(model.books),
    }
    data_dir = write_tables(output_dir, heldout_ratings=heldout, **factors)
    return {
        row["panel"]: row
        for row in run_sql(data_dir, evaluation_sql.METRICS_PER_PANEL).to_pylist()
    }


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    return actual == expected
