"""Bronze layer: raw CSV files, stored one per row and each parsed using its own header.

``files`` is a table with at least ``file_id``, ``ano_pesquisa`` and ``csv_text``. A large file may span
multiple rows, each holding the header and a run of complete records; see ``with_part_columns``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import csv_text
from tallylake.functions.expressions import evaluate_once, nested_literal
from tallylake.functions.headers import column_names
from tallylake.questionnaire import EDITION, EDITIONS, Edition

BLOCK_RECORDS = 500
ORDINARY_FILE_BYTES = 8 * 1024 * 1024


def file_text() -> Column:
    """Return a file's CSV text with the byte order mark removed."""
    return csv_text.strip_byte_order_mark(F.col("csv_text"))


def file_digest() -> Column:
    """Return the SHA-256 hash of a file's edition and text as the ``digest`` column."""
    return F.sha2(F.concat_ws("\n", EDITION, "csv_text"), 256).alias("digest")


def with_part_columns(files: DataFrame) -> DataFrame:
    """Add any missing multipart columns, using the defaults for a single-part file.

    ``part`` is the zero-based part index, ``records_before`` is the number of data records in earlier parts,
    and ``digest`` is the hash of the whole file.
    """
    defaults = {
        "part": F.lit(0).cast("bigint"),
        "records_before": F.lit(0).cast("bigint"),
        "digest": file_digest(),
    }
    return files.withColumns(
        {name: value for name, value in defaults.items() if name not in files.columns}
    )


def get_first_parts(files: DataFrame) -> DataFrame:
    """Return the first part of each file, which has the header and ``digest`` but may not have all records."""
    return with_part_columns(files).filter(F.col("part") == 0)


def is_oversized() -> Column:
    """Return whether the CSV text is too large to parse in a single task."""
    return F.coalesce(F.octet_length("csv_text") > ORDINARY_FILE_BYTES, F.lit(False))


def header_record() -> Column:
    """Return a file's first record as the ``header`` column, or null for an empty file."""
    return csv_text.first_record(file_text()).alias("header")


def raw_headers() -> Column:
    """Parse ``header`` into an array of raw column names."""
    return F.transform(csv_text.split_cells("header"), csv_text.cell_text)


def clean_headers(editions: Iterable[Edition] = EDITIONS) -> Column:
    """Parse ``header`` into cleaned column names, using the header format of the file's edition."""
    has_tuple_headers = F.col(EDITION).isin(
        [edition.name for edition in editions if edition.tuple_headers]
    )
    return column_names(raw_headers(), has_tuple_headers)


def header_width() -> Column:
    """Return the number of cells in ``header``."""
    return F.array_size(csv_text.split_cells("header"))


def split_into_blocks(files: DataFrame, *kept: str, **file_cols: Column) -> DataFrame:
    """Split oversized files into blocks of complete records without a shuffle. Other files become one block each.

    Returns ``file_id``, the edition, ``records_before``, ``block_no``, the ``block`` text, the passthrough columns
    in ``kept`` and the expressions in ``file_cols``. These expressions may reference the file's ``header``. They
    are computed here because Spark would otherwise re-evaluate them for every record.
    """
    text = file_text()
    blocks = F.when(
        is_oversized(), csv_text.split_blocks(text, BLOCK_RECORDS)
    ).otherwise(F.array(text))
    enriched_files = (
        with_part_columns(files)
        .withColumn("header", header_record())
        .withColumns(file_cols)
    )
    return enriched_files.select(
        "file_id",
        EDITION,
        "records_before",
        *kept,
        *file_cols,
        F.posexplode(blocks).alias("block_no", "block"),
    )


def spread(blocks: DataFrame) -> DataFrame:
    """Repartition blocks to distribute them evenly across tasks."""
    return blocks.repartition("file_id", "records_before", "block_no")


def read_blocks(files: DataFrame, **file_cols: Column) -> DataFrame:
    """Apply ``split_into_blocks``, repartitioning only the blocks of oversized files."""
    regular, oversized = (
        split_into_blocks(files.filter(condition), **file_cols)
        for condition in (~is_oversized(), is_oversized())
    )
    return regular.union(spread(oversized))


def parse_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with its per-file ``record_no``, raw ``record`` text and ``cells``.

    The header is record 0. Cells are left raw; decode the required ones with ``cell_value``.
    """
    index_in_part = F.col("block_no").cast("bigint") * BLOCK_RECORDS + F.col("place")
    return (
        blocks.select(
            "*", F.posexplode(csv_text.split_records("block")).alias("place", "record")
        )
        .withColumn(
            "record_no",
            F.when(
                index_in_part > 0, index_in_part + F.col("records_before")
            ).otherwise(0),
        )
        .withColumn("cells", csv_text.split_cells("record"))
        .drop("records_before", "block_no", "block", "place")
    )


def read_records(files: DataFrame, **file_cols: Column) -> DataFrame:
    """Apply ``parse_records`` to all files, including ``file_id``, the edition and the columns in ``file_cols``."""
    return parse_records(read_blocks(files, **file_cols))


def source_column_indices(
    source_cols: Mapping[str, Sequence[str | None]],
    editions: Iterable[Edition] = EDITIONS,
) -> Column:
    """Return the zero-based ``header`` index of each cleaned name in ``source_cols`` for the file's edition."""
    expected_names = F.try_element_at(
        nested_literal(source_cols, "map<string,array<string>>"), EDITION
    )

    def find_indices(header_names: Column) -> Column:
        return F.transform(
            expected_names,
            lambda name: F.array_position(header_names, name).cast("int") - 1,
        )

    return evaluate_once(clean_headers(editions), find_indices)


def extract_columns(blocks: DataFrame, names: Sequence[str], *kept: str) -> DataFrame:
    """Extract each data record's cells at the indices in ``places`` as columns ``names``, passing through ``kept``.

    A value is null if the cell is empty, the record is too short or the column is missing from the header.
    """
    values = (
        csv_text.cell_value(F.get("cells", F.get("places", i))).alias(name)
        for i, name in enumerate(names)
    )
    return parse_records(blocks).filter(F.col("record_no") > 0).select(*values, *kept)
