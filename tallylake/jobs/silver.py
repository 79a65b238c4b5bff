"""Bronze to silver: load each edition's CSV files into one Parquet table with normalized column names."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallylake.functions.csv_text import split_blocks
from tallylake.operators.conform import with_inferred_types
from tallylake.questionnaire import EDITION, EDITIONS, GOLD_SCHEMA, LOAD_TIME, Edition
from tallylake.session import run_concurrently, session_defaults
from tallylake.sources.deliveries import (
    BLOCK_RECORDS,
    clean_headers,
    split_into_blocks,
    file_text,
    header_record,
    is_oversized,
    extract_columns,
    source_column_indices,
    spread,
    with_part_columns,
)
from tallylake.sources.lake import (
    TRACE_COLUMNS,
    TRACE_PREFIX,
    has_silver,
    loading_silver,
)
from tallylake.sources.storage import materialize, release_materialized

MAX_COLUMNS = 20_000

# Generated code for wide rows must be split into methods small enough for the JVM to JIT-compile.
_WIDE_ROW_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Maps each of an edition's columns, in header order, to a checksum of the files that contain it.
ColumnLayout = dict[str, int]

log = logging.getLogger(__name__)


def load_silver(
    files: DataFrame,
    silver_dir: str,
    editions: Sequence[Edition] = EDITIONS,
    *,
    infer_types: bool = False,
    traced: bool = False,
    resume: bool = False,
    max_columns: int = MAX_COLUMNS,
    before_commit: Callable[[str], None] | None = None,
) -> list[str]:
    """Write or overwrite one table per edition and return the names of the editions written.

    Each table has the union of its files' columns, the edition and the load time; ``traced`` adds lineage columns
    for file name and record number. Values stay strings, so that the schema does not depend on the data, unless
    ``infer_types`` enables a pass that infers numeric, boolean and temporal types. Raises ``ValueError`` if an
    edition has more than ``max_columns`` columns.

    The files are scanned twice, once for headers and once for records, regardless of the number of editions.
    Only oversized files are shuffled.

    With ``resume``, an edition is skipped if a previous run fully loaded it from the same files.
    ``before_commit`` is called with the edition name after its data is written; if it raises, that
    edition's load is treated as incomplete.
    """
    spark = files.sparkSession
    passthrough_cols = ["file_name"] * traced
    prescan_df = _prescan_files(files.filter(_in_editions(editions)), passthrough_cols)
    layouts = _discover_layouts(prescan_df, editions, max_columns)
    versions = {
        name: sha256(repr((layouts[name], infer_types, traced)).encode()).hexdigest()[
            :32
        ]
        for name in layouts
    }
    loaded = [
        name
        for name, version in versions.items()
        if resume and has_silver(spark, silver_dir, name, version)
    ]
    pending = [edition for edition in editions if edition.name not in loaded]
    cols_by_edition = {
        edition.name: _order_columns(edition, layouts[edition.name])
        for edition in pending
    }

    col_indices = source_column_indices(cols_by_edition, pending)
    regular_blocks = split_into_blocks(
        files.filter(_in_editions(pending) & ~is_oversized()),
        *passthrough_cols,
        places=col_indices,
    )
    oversized_blocks = prescan_df.filter(
        _in_editions(pending) & F.isnotnull("block")
    ).withColumn("places", col_indices)
    positional_cols = [
        f"cell_{index}"
        for index in range(max(map(len, cols_by_edition.values()), default=0))
    ]
    lineage_cols = list(TRACE_COLUMNS) * traced
    parsed_df = extract_columns(
        regular_blocks.union(spread(oversized_blocks.select(regular_blocks.columns))),
        positional_cols,
        EDITION,
        *lineage_cols,
    )

    def load_edition(edition: Edition) -> None:
        col_names = cols_by_edition[edition.name]
        edition_df = parsed_df.filter(F.col(EDITION) == edition.name).select(
            *positional_cols[: len(col_names)], EDITION, *lineage_cols
        )
        silver_df = edition_df.toDF(
            *col_names, EDITION, *(TRACE_PREFIX + name for name in lineage_cols)
        )
        if infer_types:
            # Skip columns that gold stores as strings, even if they look numeric: "7.0" must not become "7".
            string_cols = {
                source
                for name, source in edition.columns.items()
                if GOLD_SCHEMA[name].dataType == StringType()
            }
            silver_df = with_inferred_types(
                silver_df, [name for name in col_names if name not in string_cols]
            )
        with loading_silver(
            spark, silver_dir, edition.name, versions[edition.name]
        ) as path:
            silver_df.withColumn(LOAD_TIME, F.current_timestamp()).write.parquet(
                path, mode="overwrite"
            )
            if before_commit:
                before_commit(edition.name)
        log.info("wrote silver %s to %s", edition.name, path)

    with session_defaults(spark, _WIDE_ROW_CONF):
        # Each edition has its own schema and needs a separate write, so cache the parsed records for reuse.
        if len(pending) > 1 or infer_types:
            parsed_df.persist().count()
        try:
            run_concurrently(spark, load_edition, pending)
        finally:
            parsed_df.unpersist()
            release_materialized(prescan_df)
    return [edition.name for edition in pending]


def _in_editions(editions: Sequence[Edition]) -> Column:
    return F.col(EDITION).isin([edition.name for edition in editions])


def _prescan_files(files: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Materialize the first scan: each file's ``header`` and ``checksum``, plus the blocks of oversized files."""
    blocks = F.when(is_oversized(), split_blocks(file_text(), BLOCK_RECORDS))
    annotated_df = with_part_columns(files).withColumns(
        {"header": header_record(), "checksum": F.xxhash64("csv_text")}
    )
    metadata_cols = [
        "file_id",
        EDITION,
        "records_before",
        *passthrough_cols,
        "header",
        "checksum",
    ]
    return materialize(
        annotated_df.select(
            *metadata_cols, F.posexplode_outer(blocks).alias("block_no", "block")
        ),
        "headers",
    )


def _discover_layouts(
    prescan_df: DataFrame, editions: Sequence[Edition], max_columns: int
) -> dict[str, ColumnLayout]:
    """Return each edition's column layout. Only column metadata is collected to the driver."""
    checksum = F.sum(F.col("checksum").cast("decimal(20,0)")).alias("checksum")
    headers_df = (
        prescan_df.filter(F.coalesce("block_no", F.lit(0)) == 0)
        .groupBy(EDITION, "header")
        .agg(checksum)
    )
    columns_df = (
        headers_df.select(
            EDITION,
            "checksum",
            F.posexplode(clean_headers(editions)).alias("place", "name"),
        )
        .groupBy(EDITION, "name")
        .agg(F.min("place").alias("place"), F.sum("checksum").alias("checksum"))
    )
    layouts: dict[str, ColumnLayout] = {edition.name: {} for edition in editions}
    for row in (
        columns_df.orderBy("place", "name")
        .limit(len(editions) * max_columns + 1)
        .collect()
    ):
        layouts[row[EDITION]][row["name"]] = int(row["checksum"])
        if len(layouts[row[EDITION]]) > max_columns:
            raise ValueError(
                f"edition {row[EDITION]} has more than {max_columns} columns; do files lack their header?"
            )
    return layouts


def _order_columns(edition: Edition, layout: ColumnLayout) -> list[str]:
    """Return the data columns with the id first, even if a revised survey form has moved it."""
    col_names = (name for name in layout if name not in (EDITION, LOAD_TIME))
    return sorted(col_names, key=lambda name: name != edition.columns.get("id"))
