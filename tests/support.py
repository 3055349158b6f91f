"""Helpers for building small inputs and comparing results."""

import gzip
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from operator import itemgetter
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readingpacks.operators import annotations, ledger
from readingpacks.scale import components, joins, sampling
from readingpacks.sources.catalog import Database
from readingpacks.sources.filesystem import Location
from readingpacks.sources.schemas import INPUT_SCHEMAS
from readingpacks.sources.shelf import PackStore
from readingpacks.statements import load_statement

LONG_QUESTION = "Que faudrait-il changer en premier lieu ?"


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow input table from tuples or mappings, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    mappings = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(mappings, schema)


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def form(
    reference: str | None,
    postcode: str | None = None,
    *answers: str | None,
    **fields: object,
) -> dict:
    """Build a synthetic contribution. The author ID is derived from the reference unless overridden."""
    responses = [
        {"question_id": f"q{question_no}", "question": LONG_QUESTION, "answer": answer}
        for question_no, answer in enumerate(answers, 1)
    ]
    id_fields = {
        "reference": reference,
        "contribution_id": f"id {reference}",
        "author_id": f"author {reference}",
    }
    return id_fields | {"postcode": postcode, "responses": responses} | fields


def with_load_numbers(contributions: Iterable[dict]) -> list[dict]:
    """Add a 1-based ``load_no`` to each contribution, in input order."""
    return [row | {"load_no": load_no} for load_no, row in enumerate(contributions, 1)]


def entries(pairs: Iterable[tuple[str, str | None]]) -> list[tuple]:
    """Build ledger rows from (target_id, reference) pairs, numbered in input order."""
    return [(entry_no, *pair) for entry_no, pair in enumerate(pairs, 1)]


def records(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return frame.toArrow().to_pylist()


def tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = records(frame.select(*columns) if columns else frame)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""

    def sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name, value in actual_row.items():
            actual_value = (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            assert (
                actual_value == expected_row[name]
            ), f"{name}: {actual_row} instead of {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, non-nested types and rows."""
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(field.type) or field.type == expected_field.type
        ), f"{field} instead of {expected_field}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_matches_sql(frame: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query on the given data folder."""
    assert_same_table(frame.toArrow(), run_sql(folder, sql))


def documents(spark: SparkSession, output_dir: str | Path) -> dict[str, str]:
    """Return the text of every finished pack, keyed by target ID."""
    texts = {}
    for pack in records(PackStore(Database(spark, output_dir)).finished()):
        (file,) = Path(pack["folder"].removeprefix("file:")).glob("*.gz")
        assert pack["target_id"] not in texts
        texts[pack["target_id"]] = gzip.decompress(file.read_bytes()).decode()
    return texts


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map every file under a folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config values and restore them on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def lowered_thresholds(spark: SparkSession) -> Iterator[None]:
    """Lower size thresholds so that small inputs exercise the large-table code paths."""
    with (
        mock.patch.multiple(joins, MAX_BROADCAST_BYTES=0, ROWS_PER_SALT=5),
        mock.patch.object(sampling, "ROWS_PER_BAND", 5),
        mock.patch.object(components, "EDGES_PER_TASK", 20),
        mock.patch.object(ledger, "READERS_PER_TILE", 3),
        mock.patch.multiple(annotations, MAX_VOTES_PER_WINDOW=10, VOTES_PER_TASK=100),
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
    ):
        yield


def largest_task_share(frame: DataFrame, condition: str) -> float:
    """Measure skew as the largest fraction of rows matching ``condition`` in a single partition."""
    task_counts = Counter(
        tuples(
            frame.selectExpr("*", "spark_partition_id() AS task").where(condition),
            "task",
        )
    )
    return max(task_counts.values()) / task_counts.total()


@contextmanager
def scans_of(spark: SparkSession, column: str) -> Iterator[list[str]]:
    """Capture the file scan nodes that read ``column`` from the query plans executed in the block."""

    def with_scan_capture(action: Callable) -> Callable:
        def explain_and_run(
            frame: DataFrame, *args: object, **kwargs: object
        ) -> object:
            plan = spark._jvm.PythonSQLUtils.explainString(
                frame._jdf.queryExecution(), "formatted"
            )
            scans.extend(
                node
                for node in plan.split("\n\n")
                if column in node.partition("ReadSchema")[2]
            )
            return action(frame, *args, **kwargs)

        return explain_and_run

    scans, df_class = [], type(spark.range(0))
    actions = {
        name: with_scan_capture(getattr(df_class, name))
        for name in ("checkpoint", "collect", "toArrow")
    }
    with mock.patch.multiple(
        df_class, write=property(with_scan_capture(df_class.write.fget)), **actions
    ):
        yield scans


def run_statement(folder: str, name: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return run_sql(folder, load_statement(name)).to_pylist()


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    """Group rows by the given columns. Composite keys are tuples."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def make_registers(**postcodes_by_surname: Iterable[str]) -> dict[str, list]:
    """Build synthetic register tables with one district per surname. Its representative's key is ``<surname>,A``."""
    tables = {"recipients": [], "district_communes": [], "postal_communes": []}
    for district, (surname, postcodes) in enumerate(postcodes_by_surname.items(), 1):
        tables["recipients"].append(("01", f"{district:02d}", surname, "A", "F"))
        tables["district_communes"].append(
            {"dept": "1", "commune": str(district), "district": str(district)}
        )
        tables["postal_communes"] += [
            (f"01{district:03d}", surname.upper(), code, 5.0, 46.0)
            for code in postcodes
        ]
    return tables


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def stopping_at(marker: str, occurrence: int = 1) -> Iterator[None]:
    """Inject a crash just before a write to a path containing ``marker`` commits, and expect the block to fail."""
    original_touch = Location.touch
    match_counter = count(1)

    def fail_or_touch(location: Location) -> None:
        if marker in location.path and next(match_counter) == occurrence:
            raise SimulatedCrash(location.path)
        original_touch(location)

    with mock.patch.object(Location, "touch", fail_or_touch), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ) as exc_info:
        yield
    assert marker in str(exc_info.value)
