"""Helpers for building small test tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from vasculum.sources.schemas import SCHEMAS
from vasculum.sources.scratch import new_scratch_path

INPUT_TABLES = (
    "occurrences",
    "trip_summaries",
    "claims",
    "profiles",
    "person_payloads",
    "dataset_payloads",
    "download_payloads",
    "occurrence_lines",
    "claim_changes",
    "lookup_requests",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(
    column_types: Mapping[str, str], rows: Iterable[Mapping]
) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def frame(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema of the form ``name type, ...``."""
    column_types = dict(column.split() for column in ddl.split(","))
    return spark.createDataFrame(
        _to_arrow_table(
            column_types, (dict(zip(column_types, row, strict=True)) for row in rows)
        )
    )


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Iterable[Mapping]
) -> None:
    """Append one Parquet file to an input table, filling missing columns with nulls."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[table].types, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, creating empty ones for any that are not provided."""
    for table in {*INPUT_TABLES, *tables}:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def specimen(
    gbifid: int, trip: object = None, surname: str | None = None, **columns: object
) -> dict:
    trip_id = None if trip is None else str(trip)
    return {
        "gbifid": gbifid,
        "cluster_stage1_id": trip_id,
        "recordedby_first_familyname": surname,
        **columns,
    }


def claim(gbifid: object, person_id: str, role: str = "recordedBy") -> dict:
    registry_prefix = (
        "http://wikidata.example/entity/"
        if person_id.startswith("Q")
        else "https://orcid.example/"
    )
    return {
        "subject": f"https://specimens.example/occurrence/{gbifid}",
        "predicate": f"http://terms.example/dwc/iri/{role}",
        "object": registry_prefix + person_id,
    }


def run_sql(
    data_dir: Path | str, query: str, tables: Sequence[str] = INPUT_TABLES
) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float) and math.isnan(value):
        return 2, 0
    return (0, 0) if value is None else (1, value)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing doubles within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def new_scratch_tables(spark: SparkSession) -> Iterator[set[Path]]:
    """Yield a set that is populated on exit with the intermediate tables the block created and did not delete."""
    scratch_dir = Path(new_scratch_path(spark).removeprefix("file:")).parent
    existing_tables = set(scratch_dir.iterdir())
    remaining_tables = set()
    yield remaining_tables
    remaining_tables.update(set(scratch_dir.iterdir()) - existing_tables)


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final adaptive (AQE) plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def planned_shuffles() -> Iterator[list[set[str]]]:
    """Yield a list that records the input column names of each shuffle planned for writes within the block."""
    shuffles = []
    original_init = DataFrameWriter.__init__

    def record_shuffles_and_init(writer: DataFrameWriter, rows: DataFrame) -> None:
        plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
            rows._jdf.queryExecution(), "formatted"
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", line))
            for line in re.findall(r"\) Exchange\nInput (.*)", plan)
        )
        original_init(writer, rows)

    with patch.object(DataFrameWriter, "__init__", record_shuffles_and_init):
        yield shuffles
