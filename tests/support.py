"""Helpers for building small tables and comparing results. All rows built by the tests are synthetic."""

from __future__ import annotations

import csv
import io
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.sources.tables import SCHEMAS

TABLES = (*SCHEMAS, "silver_2023", "silver_2024", "silver_2025_2026")
FILES_SCHEMA = "file_id bigint, ano_pesquisa string, csv_text string"


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(result: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    with settings(result.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        result.collect()
        return result._jdf.queryExecution().executedPlan().toString()


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_csv_text(records: Iterable[Iterable[str]], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def load_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, rounding floats in the sort key so their last digits do not affect order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            f"{value:.6f}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(query))


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, tolerating float error from summation order."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def options(answer: str | None) -> frozenset[str]:
    """Parse a comma-separated multi-select answer into its set of options."""
    return frozenset(
        option.strip(" ") for option in re.split(r",\s*", answer or "", flags=re.ASCII)
    ) - {""}


def is_blank(text: str | None) -> bool:
    return not (text or "").strip(" ")


def parse_salary_band(text: str | None) -> tuple[float, float] | None:
    """Return the bounds of a salary band, or None if invalid. An open-ended band has an infinite upper bound."""
    amounts = [
        float(digits) for digits in re.findall("[0-9]+", (text or "").replace(".", ""))
    ]
    if len(amounts) == 1:
        amounts = (
            [*amounts, math.inf] if "acima de" in text.lower() else [0.0, *amounts]
        )
    return tuple(amounts) if len(amounts) == 2 and amounts[0] < amounts[1] else None


def estimate_salary(text: str | None) -> float | None:
    bounds = parse_salary_band(text)
    return bounds and (bounds[0] if math.isinf(bounds[1]) else sum(bounds) / 2)


def compute_greedy_cover(
    set_counts: Mapping[Iterable[str], int], max_steps: int
) -> list[tuple]:
    """Return (step, item, newly covered rows, cumulative percentage) for each step of greedy maximum coverage."""
    total_rows = sum(set_counts.values())
    selected = []
    while set_counts and len(selected) < max_steps:
        gains = sum(
            (
                Counter(dict.fromkeys(items, count))
                for items, count in set_counts.items()
            ),
            Counter(),
        )
        best = min(gains, key=lambda item: (-gains[item], item))
        set_counts = {
            items: count for items, count in set_counts.items() if best not in items
        }
        selected.append(
            (
                len(selected) + 1,
                best,
                gains[best],
                100 * (total_rows - sum(set_counts.values())) / total_rows,
            )
        )
    return selected
