"""Profiling of delivered CSV files before ingestion: records, headers, types and mapping coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.casts import (
    NUMERIC_TYPES,
    mask_has_type,
    compatible_type_mask,
    narrowest_type,
)
from tallylake.functions.csv_text import cell_value, count_records
from tallylake.functions.expressions import nested_literal
from tallylake.questionnaire import EDITION, EDITIONS, GOLD_COLUMNS, Edition
from tallylake.sources.deliveries import (
    clean_headers,
    file_text,
    get_first_parts,
    header_record,
    header_width,
    raw_headers,
    read_records,
    with_part_columns,
)


def csv_records(files: DataFrame) -> DataFrame:
    """Return each file's data records, with ``cells`` padded or truncated to the width of its header."""
    records = read_records(files, width=header_width()).filter(F.col("record_no") > 0)
    padded = F.concat("cells", F.array_repeat(F.lit(""), "width"))
    return records.select(
        "file_id",
        "record_no",
        F.transform(F.slice(padded, 1, "width"), cell_value).alias("cells"),
    )


def clean_header_names(
    files: DataFrame, editions: Sequence[Edition] = EDITIONS
) -> DataFrame:
    """Map each file's raw headers to the column names assigned during ingestion."""
    headers = get_first_parts(files).select("file_id", EDITION, header_record())
    header_pairs = F.arrays_zip(
        raw_headers().alias("raw_header"), clean_headers(editions).alias("column_name")
    )
    exploded = headers.select(
        "file_id", F.posexplode(header_pairs).alias("place", "trail")
    )
    return exploded.select(
        "file_id", (F.col("place") + 1).alias("header_no"), "trail.*"
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-null values under each raw header, with min and max if numeric."""
    records = read_records(files, headers=raw_headers())
    # Keep the header record, with null cells, so that columns without any data are still listed.
    rows = records.select(
        EDITION,
        "headers",
        F.when(F.col("record_no") > 0, F.col("cells")).alias("cells"),
    )
    cells = (
        rows.select(
            EDITION, "cells", F.posexplode_outer("headers").alias("place", "raw_header")
        )
        .withColumn("cell", cell_value(F.get("cells", "place")))
        .withColumn("fits", compatible_type_mask(F.col("cell")))
    )
    numeric_value = F.when(
        mask_has_type(F.col("fits"), "double"), F.col("cell").try_cast("double")
    )
    data_type = narrowest_type(F.bit_and("fits"))
    return cells.groupBy(EDITION, "raw_header").agg(
        data_type.alias("data_type"),
        F.count("cell").alias("filled"),
        F.when(data_type.isin(*NUMERIC_TYPES), F.min(numeric_value)).alias(
            "min_number"
        ),
        F.when(data_type.isin(*NUMERIC_TYPES), F.max(numeric_value)).alias(
            "max_number"
        ),
    )


def mapping_coverage(
    files: DataFrame, editions: Sequence[Edition] = EDITIONS
) -> DataFrame:
    """For each edition and gold column, count the files with the mapped source column and the records without it.

    This surfaces missing source columns, which are silently loaded as nulls.
    """
    record_count = F.greatest(count_records(file_text()) - 1, F.lit(0))
    part_counts = with_part_columns(files).select(
        EDITION, "part", header_record(), record_count.alias("records")
    )
    file_count = F.count_if(F.isnotnull("header") & (F.col("part") == 0))
    header_stats = part_counts.groupBy(EDITION, "header").agg(
        file_count.alias("files"), F.sum("records").alias("records")
    )

    column_maps = {edition.name: dict(edition.columns) for edition in editions}
    source_lookup = nested_literal(column_maps, "map<string,map<string,string>>")
    expected_columns = (
        header_stats.withColumn("names", clean_headers(editions))
        .withColumn(
            "gold_column",
            F.explode(F.lit([name for name in GOLD_COLUMNS if name != EDITION])),
        )
        .withColumn(
            "source_column",
            F.try_element_at(F.try_element_at(source_lookup, EDITION), "gold_column"),
        )
    )
    has_source = F.array_contains("names", F.col("source_column"))
    coverage = expected_columns.groupBy(EDITION, "gold_column", "source_column").agg(
        F.sum("files").alias("files"),
        F.sum(F.when(has_source, F.col("files")).otherwise(0)).alias(
            "files_with_source"
        ),
        F.sum(F.when(has_source, 0).otherwise(F.col("records"))).alias(
            "records_without_source"
        ),
    )
    status = (
        F.when(F.isnull("source_column"), "unmapped")
        .when(F.col("files_with_source") == 0, "missing")
        .when(F.col("files_with_source") == F.col("files"), "complete")
        .otherwise("partial")
    )
    return coverage.withColumn("status", status)
