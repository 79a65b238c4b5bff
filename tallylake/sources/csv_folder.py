"""Read a folder of CSV files as a bronze table. The source files are never modified.

Spark's CSV reader cannot split multiline CSV files, so a large export would be read by a single task.
This module reads large files as lines of text, which is splittable, and returns them in multiple parts.
File IDs, record numbers, cell values and duplicate detection behave the same regardless of file size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.csv_text import (
    count_records,
    has_unclosed_quote,
    first_record,
    strip_byte_order_mark,
)
from tallylake.questionnaire import EDITION, EDITIONS, Edition
from tallylake.sources.deliveries import ORDINARY_FILE_BYTES, with_part_columns
from tallylake.sources.storage import Folder, materialize

CHUNK_LINES = 5_000
CSV_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[cC][sS][vV]"}

_FILE_COLUMNS = ["file_id", EDITION, "file_name", "arrived_at"]
_CHUNK_KEY = ["file_id", "chunk"]
_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    editions: Sequence[Edition] = EDITIONS,
    whole_file_bytes: int = ORDINARY_FILE_BYTES,
    chunk_lines: int = CHUNK_LINES,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read all UTF-8 ``*.csv`` files in the folder into the ``export_files`` schema.

    A file's edition is the first edition name in its relative path, e.g. ``2024/a.csv`` or
    ``answers_2024.csv``; ``ValueError`` is raised if there is none. If any file is larger than
    ``whole_file_bytes``, the result also has the columns added by ``with_part_columns``. An unclosed quote
    fails the job that reads the file. Pass full paths in ``only`` to restrict the read to those files.
    """
    reader = spark.read.options(**CSV_SOURCE_OPTIONS)
    root = Folder(spark, folder)
    metadata_cols = file_metadata_columns(root, editions)
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    paths = (
        [folder]
        if only is None
        else [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in only]
    )

    listing = (
        reader.format("binaryFile")
        .load(paths)
        .select(*metadata_cols, is_small.alias("small"))
    )
    unmatched_file, all_small = listing.agg(
        F.min(F.when(F.isnull(EDITION), F.col("file_name"))), F.every("small")
    ).first()
    if unmatched_file:
        raise ValueError(f"cannot tell the edition of {unmatched_file} in {folder}")

    small_files = _to_export_files(
        reader.text(paths, wholetext=True).filter(is_small), metadata_cols
    )
    if all_small is not False:
        return small_files
    chunks = _read_chunks(
        reader.text(paths, wholetext=False, lineSep="\n").filter(~is_small),
        metadata_cols,
        chunk_lines,
    )
    return with_part_columns(small_files).unionByName(_merge_chunks_into_parts(chunks))


def file_metadata_columns(
    root: Folder, editions: Sequence[Edition] = EDITIONS
) -> list[Column]:
    """Derive ``file_id``, the edition, ``file_name`` and ``arrived_at`` from ``_metadata`` for files under ``root``."""
    segments = F.split(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/+"
    )
    name = F.array_join(
        F.slice(
            segments,
            len(re.split("/+", root.uri.rstrip("/"))) + 1,
            F.array_size(segments),
        ),
        "/",
    )
    edition_pattern = "|".join(
        sorted((re.escape(edition.name) for edition in editions), key=len, reverse=True)
    )
    edition = F.regexp_substr(name, F.lit(f"(?<![0-9])(?:{edition_pattern})(?![0-9])"))
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), F.col("_metadata.file_modification_time")
    )
    return [
        value.alias(column)
        for value, column in zip(
            (F.xxhash64(name), edition, name, modified_at), _FILE_COLUMNS
        )
    ]


def _to_export_files(
    whole_files: DataFrame, metadata_cols: Sequence[Column]
) -> DataFrame:
    """Convert files read in ``wholetext`` mode to ``export_files`` rows."""
    is_malformed = has_unclosed_quote(strip_byte_order_mark(F.col("value")))
    validated_text = F.when(is_malformed, _raise_unclosed_quote()).otherwise(
        F.col("value")
    )
    return whole_files.select(*metadata_cols, "value").select(
        *_FILE_COLUMNS, validated_text.alias("csv_text")
    )


def _raise_unclosed_quote() -> Column:
    return F.raise_error(
        F.concat(
            "file_name",
            F.lit(" has a quote that is never closed; was the file cut off?"),
        )
    )


def _read_chunks(
    lines: DataFrame, metadata_cols: Sequence[Column], chunk_lines: int
) -> DataFrame:
    """Group consecutive lines into chunks without a shuffle. Materialized because a rescan may split differently."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_chunk_start = np.arange(len(batch)) % chunk_lines == 0
            for key in (
                batch["file_id"].to_numpy(),
                batch["chunk"].field(0).to_numpy(),
            ):
                is_chunk_start[1:] |= key[1:] != key[:-1]
            offsets = np.append(np.flatnonzero(is_chunk_start), len(batch))
            chunk_texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["value"].cast(pa.string())),
                "\n",
            )
            yield batch.filter(is_chunk_start).drop_columns("value").append_column(
                "value", chunk_texts
            )

    chunk_id = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    ).alias("chunk")
    indexed_lines = lines.select(
        *metadata_cols, "_metadata.file_size", chunk_id, "value"
    )
    return materialize(
        indexed_lines.mapInArrow(concat_lines, indexed_lines.schema), "csv-chunks"
    )


def _compute_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's ``part``, its record and line offsets, and whether it is self-contained (``alone``).

    Each chunk is parsed for both initial states: outside and inside a quoted cell. It either ends in the same
    state in both cases, or preserves or toggles the state. So only a few values per chunk need sorting per file.
    """
    text = F.col("value")
    text_in_quotes = F.concat(F.lit('"\n'), "value")
    chunk_stats = chunks.select(
        *_CHUNK_KEY,
        "file_name",
        has_unclosed_quote(text).alias("opens"),
        has_unclosed_quote(text_in_quotes).alias("stays_open"),
        count_records(text).alias("records"),
        (count_records(text_in_quotes) - 1).alias("records_if_continued"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1).alias(
            "lines"
        ),
    )
    file_window = Window.partitionBy("file_id").orderBy("chunk")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    starts_in_quotes = F.col("continues")
    base_state = F.last(
        F.when(opens == stays_open, opens != F.col("flipped")), ignorenulls=True
    ).over(running_window)
    records_started = F.sum(
        F.when(starts_in_quotes, F.col("records_if_continued")).otherwise(
            F.col("records")
        )
    ).over(preceding_window)
    quote_states = (
        chunk_stats.withColumn(
            "flipped", F.count_if(opens & ~stays_open).over(running_window) % 2 == 1
        )
        .withColumn(
            "ends_open", F.coalesce(base_state, F.lit(False)) != F.col("flipped")
        )
        .withColumn("continues", F.lag("ends_open", default=False).over(file_window))
        .withColumn("begun", F.coalesce(records_started, F.lit(0)))
    )
    unclosed_at_eof = F.col("ends_open") & F.isnull(F.lead("lines").over(file_window))
    return quote_states.select(
        *_CHUNK_KEY,
        F.count_if(~starts_in_quotes & (F.col("begun") > 0))
        .over(running_window)
        .alias("part"),
        F.when(unclosed_at_eof, _raise_unclosed_quote())
        .otherwise(~starts_in_quotes & ~F.col("ends_open"))
        .alias("alone"),
        F.greatest(F.col("begun") - 1, F.lit(0)).alias("records_before"),
        (F.sum("lines").over(running_window) - F.col("lines")).alias("lines_before"),
    )


def _merge_chunks_into_parts(chunks: DataFrame) -> DataFrame:
    """Merge chunks spanned by a quoted cell into parts, and add the file's header and digest to each part."""
    with_offsets = chunks.join(
        materialize(_compute_chunk_offsets(chunks), "csv-placement"), _CHUNK_KEY
    )
    is_standalone = F.col("alone") & (F.col("part") > 0)
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("chunk", "value")))["value"], "\n"
    )
    merged = with_offsets.filter(~is_standalone).groupBy(*_FILE_COLUMNS, "part")
    merged = merged.agg(
        F.min("records_before").alias("records_before"), merged_text.alias("value")
    )
    text = F.concat("value", F.lit("\n"))

    # Identical files have the same size, so this digest only needs to be comparable across chunked files.
    lines = with_offsets.select(
        "*", F.posexplode(F.split("value", "\n")).alias("place", "line")
    )
    hashes = (
        F.xxhash64(F.lit(seed), F.col("lines_before") + F.col("place"), "line")
        for seed in range(3)
    )
    digest = F.concat_ws("/", EDITION, "file_size", *map(F.bit_xor, hashes)).alias(
        "digest"
    )
    digests = (
        lines.groupBy("file_id", EDITION, "file_size")
        .agg(digest)
        .select("file_id", "digest")
    )
    headers = merged.filter(F.col("part") == 0).select(
        "file_id", first_record(text).alias("header")
    )
    file_info = materialize(headers.join(digests, "file_id"), "csv-files")

    parts = merged.union(
        with_offsets.filter(is_standalone).select(merged.columns)
    ).join(file_info, "file_id")
    text_with_header = F.when(F.col("part") == 0, text).otherwise(
        F.concat("header", F.lit("\r\n"), text)
    )
    return parts.select(
        *_FILE_COLUMNS,
        text_with_header.alias("csv_text"),
        "part",
        "records_before",
        "digest",
    )
