"""Near-duplicate detection using locality-sensitive hashing (LSH) on banded SetSketch registers.

Documents with identical shingle sets are deduplicated first. The rest become candidates if they share a band
of registers, are filtered by sketch likelihood, and are connected by an edge only after an exact comparison
of their shingle sets.

Only connectivity matters, so a bucket is never expanded into all its pairs. Each member is compared with the
bucket's most central document, which resolves a cluster of duplicates in linear time. To avoid missing edges,
members that are still in different components are then compared too: directly in a small bucket, and in a large one
only if they share one of their rarest shingles, as any two similar sets must (the prefix and position filters
of Xiao, Wang, Lin and Yu, WWW 2008).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    flatten_bytes,
    iter_sorted_groups,
    rebatch_by_text_bytes,
)
from tallylake.llm.frames import (
    TILE_KEYS,
    broadcast_if_small,
    limit_arrow_batch_size,
    into_tiles,
    map_sorted,
    find_connected_components,
    top_n_per_group,
)
from tallylake.llm.setsketch import (
    REGISTER_TYPE,
    REGISTERS,
    SketchComparison,
    band_width,
    sketch_sets,
)
from tallylake.llm.words import shingle_sets
from tallylake.sources.storage import materialize, release_materialized

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
MAX_SMALL_BUCKET_SIZE = 16
BLOCK_SKETCHES = 256
CELL_DOCS = 128
CELL_SHINGLES = 1_000_000

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, fingerprint binary, registers binary"
)
_PAIR_SCHEMA = "a long, b long"


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_JACCARD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    block_sketches: int = BLOCK_SKETCHES,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected component),
    ``kept`` (whether ``component_id`` equals ``doc_id``) and ``n_rows``. The false negative rate is about two in a
    million for a pair at the threshold, and lower for more similar pairs.

    Text that is null or has no words yields an empty set and no edges. Text with fewer words than a shingle
    yields one shingle. Texts are never truncated. Rows with a null id are ignored. The ``n_rows`` rows
    that share an id count as one document, represented by the text with the most shingles.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    texts = limit_arrow_batch_size(texts).filter(F.col("doc_id").isNotNull())
    sketches = _sketch_documents(texts, shingle_words)
    representative = F.min(
        F.struct("doc_id", "text_hash", "n_shingles", "registers")
    ).alias("first")
    distinct_sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(representative)
    )
    distinct_sets = materialize(
        distinct_sets.select("fingerprint", "first.*"), "distinct-sets"
    )

    members = _find_shared_buckets(distinct_sets, band_width(min_percent / 100))
    candidate_docs = _build_candidate_docs(members, distinct_sets, texts)
    verify = partial(
        _verify_pairs,
        suspects=candidate_docs,
        min_percent=min_percent,
        shingle_words=shingle_words,
    )
    edges = verify(_pair_with_centres(members, candidate_docs, min_percent))
    components = find_connected_components(edges)

    unresolved = _find_multi_group_buckets(
        members.filter(F.col("doc_id") != F.col("centre")).drop("centre"), components
    )
    if not unresolved.isEmpty():
        buckets = _split_large_buckets(
            unresolved, components, candidate_docs, min_percent, shingle_words
        )
        extra_edges = verify(
            _pair_across_groups(buckets, candidate_docs, min_percent, block_sketches)
        )
        if not extra_edges.isEmpty():
            release_materialized(components)
            components = find_connected_components(edges.union(extra_edges))
        release_materialized(extra_edges)
    release_materialized(members, candidate_docs, edges, unresolved)

    set_components = distinct_sets.select(
        "fingerprint", F.col("doc_id").alias("node")
    ).join(components, "node", "left")
    component = F.coalesce("component_id", "node", "doc_id")
    return sketches.join(set_components, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_JACCARD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, with all its columns.

    Rows with a null id and documents without words are retained. Among rows that share an id, the one with the
    longest text is kept.
    """
    assignments = find_near_duplicates(docs, min_percent, shingle_words)
    duplicates = assignments.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
        "doc_id", "kept"
    )
    duplicates = materialize(duplicates, "duplicates")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = rows.join(broadcast_if_small(duplicates), "doc_id", "anti")
    if not (repeated_ids := duplicates.filter("kept")).isEmpty():
        order = [F.length("row.text").desc(), F.to_json("row")]
        deduped = deduped.union(
            top_n_per_group(
                rows.join(repeated_ids, "doc_id", "semi"), ["doc_id"], order, 1
            ).drop("rank")
        )
    return deduped.select("row.*")


def _sketch_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            fingerprints = [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ]
            registers = [row.tobytes() for row in sketch_sets(shingles, offsets)]
            keys = {name: batch[name] for name in ("doc_id", "text_hash")}
            sketches = {
                "n_shingles": np.diff(offsets),
                "fingerprint": fingerprints,
                "registers": registers,
            }
            yield pa.record_batch(keys | sketches)

    largest = F.max(
        F.struct("n_shingles", "text_hash", "fingerprint", "registers")
    ).alias("largest")
    by_id = (
        texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)
        .groupBy("doc_id")
        .agg(largest, F.count("*").alias("n_rows"))
    )
    return materialize(by_id.select("doc_id", "largest.*", "n_rows"), "sketches")


def _find_shared_buckets(
    distinct_sets: DataFrame, registers_per_band: int
) -> DataFrame:
    """Return the members of each LSH bucket with multiple documents, along with the bucket's ``centre``.

    The centre is the member whose shared buckets have the largest total size.
    """
    band_bytes = registers_per_band * REGISTER_TYPE.itemsize
    bands = distinct_sets.withColumn(
        "band",
        F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // registers_per_band - 1))),
    )
    band_registers = F.substring(
        "registers", F.col("band") * band_bytes + 1, F.lit(band_bytes)
    )
    bands = bands.select(
        "doc_id", "band", F.xxhash64("band", band_registers).alias("bucket")
    )
    shared_buckets = materialize(
        bands.groupBy("bucket").count().filter(F.col("count") > 1), "buckets"
    )
    collisions = materialize(
        bands.join(broadcast_if_small(shared_buckets), "bucket"), "bucket-sizes"
    )

    centrality = collisions.groupBy("doc_id").agg(F.sum("count").alias("mates"))
    centres = (
        collisions.join(centrality, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("mates", "doc_id")).alias("best"))
    )
    centres = materialize(
        centres.select("bucket", F.col("best.doc_id").alias("centre")), "centres"
    )
    members = materialize(
        collisions.drop("count").join(centres, "bucket"), "bucket-members"
    )
    release_materialized(shared_buckets, collisions, centres)
    return members


def _build_candidate_docs(
    members: DataFrame, distinct_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the sketch, text and ``cell`` of each document that shares a bucket.

    A cell groups documents with the same centre, up to roughly ``CELL_DOCS`` documents and ``CELL_SHINGLES`` shingles.
    Pairs are verified by cell, so a text is shuffled once per cell, however many candidate pairs it has there.
    """
    anchors = members.groupBy("doc_id").agg(F.min("centre").alias("anchor"))
    anchored = materialize(
        distinct_sets.drop("fingerprint").join(anchors, "doc_id"), "anchors"
    )
    n_cells = F.ceil(
        F.greatest(F.count("*") / CELL_DOCS, F.sum("n_shingles") / CELL_SHINGLES)
    )
    cell_counts = materialize(
        anchored.groupBy("anchor").agg(n_cells.alias("cells")), "cells"
    )
    cell = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), F.col("cells"))).alias(
        "cell"
    )
    cell_assignments = anchored.join(cell_counts, "anchor").select(
        "doc_id", "n_shingles", "registers", cell
    )

    join_keys = ["doc_id", "text_hash"]
    candidate_texts = texts.join(
        broadcast_if_small(anchored.select(*join_keys)), join_keys, "semi"
    ).select("doc_id", "text")
    candidate_docs = materialize(
        candidate_texts.dropDuplicates(["doc_id"]).join(cell_assignments, "doc_id"),
        "suspects",
    )
    release_materialized(anchored, cell_counts)
    return candidate_docs


def _pair_with_centres(
    members: DataFrame, suspects: DataFrame, min_percent: int
) -> DataFrame:
    """Pair each member with its bucket's centre, keeping the pairs that pass the sketch filter."""

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = (_decode_registers(batch[f"registers_{side}"]) for side in "ab")
            sizes = (batch[f"size_{side}"].to_numpy() for side in "ab")
            yield batch.select(["a", "b"]).filter(
                SketchComparison(*sketches, *sizes).may_reach(min_percent / 100)
            )

    pairs = (
        members.filter(F.col("doc_id") != F.col("centre"))
        .select("centre", "doc_id")
        .toDF("a", "b")
        .distinct()
    )
    for side in "ba":
        sketches = suspects.select("doc_id", "n_shingles", "registers").toDF(
            side, f"size_{side}", f"registers_{side}"
        )
        pairs = pairs.join(sketches, side)
    return pairs.mapInArrow(filter_by_sketch, _PAIR_SCHEMA)


def _find_multi_group_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Materialize the members of buckets that span multiple components.

    Members of a bucket's largest component are flagged as ``settled``.
    """
    members = members.join(components.toDF("doc_id", "group"), "doc_id", "left")
    members = members.withColumn("group", F.coalesce("group", "doc_id"))
    bucket_stats = members.groupBy("bucket", "group").count().groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.max(F.struct("count", "group")).alias("main"), F.sum("count").alias("total")
    ).select(
        "bucket",
        F.col("main.group").alias("main_group"),
        F.col("main.count").alias("n_settled"),
        (F.col("total") - F.col("main.count")).alias("n_open"),
    )
    bucket_stats = materialize(
        bucket_stats.filter(F.col("n_open") > 0), "bucket-shares"
    )
    unresolved = members.join(bucket_stats, "bucket").withColumn(
        "settled", F.col("group") == F.col("main_group")
    )
    unresolved = materialize(unresolved.drop("main_group"), "mixed-buckets")
    release_materialized(bucket_stats)
    return unresolved


def _split_large_buckets(
    buckets: DataFrame,
    components: DataFrame,
    suspects: DataFrame,
    min_percent: int,
    shingle_words: int,
) -> DataFrame:
    """Replace large buckets with one bucket per rare shingle of their members, using prefix and position filters.

    With each set sorted by ascending shingle frequency, the overlap of two sets is bounded by the number of shingles
    each has left (``room``) at their first common shingle. A document is assigned to a shingle's bucket only if that
    bound can meet the threshold.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            sizes = np.diff(offsets)
            doc_columns = {
                "doc_id": batch["doc_id"].to_numpy().repeat(sizes),
                "size": sizes.repeat(sizes),
            }
            yield pa.record_batch(doc_columns | {"bucket": shingles.view(np.int64)})

    is_large = F.col("n_open") + F.col("n_settled") > MAX_SMALL_BUCKET_SIZE
    small_buckets = buckets.filter(~is_large).withColumn(
        "room", F.lit(None).cast("long")
    )
    if buckets.filter(is_large).isEmpty():
        return small_buckets
    texts = suspects.select("doc_id", "text").join(
        buckets.filter(is_large).select("doc_id").distinct(), "doc_id"
    )
    shingles = texts.mapInArrow(explode_shingles, "doc_id long, size long, bucket long")
    shared_shingles = materialize(
        shingles.groupBy("bucket").count().filter(F.col("count") > 1), "shared-shingles"
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "bucket")
    )
    prefixes = (
        shingles.join(broadcast_if_small(shared_shingles), "bucket")
        .withColumn("room", max_overlap)
        .drop("count")
    )
    prefixes = materialize(
        prefixes.filter(F.col("room") * 100.0 >= F.col("size") * min_percent),
        "prefixes",
    )
    min_sizes = materialize(
        prefixes.groupBy("bucket").agg(F.min("size").alias("smallest")), "smallest-sets"
    )
    can_match = (
        F.col("room") * (100.0 + min_percent)
        >= (F.col("size") + F.col("smallest")) * min_percent
    )
    split_buckets = _find_multi_group_buckets(
        prefixes.join(min_sizes, "bucket")
        .filter(can_match)
        .select("bucket", "doc_id", "room"),
        components,
    )
    release_materialized(shared_shingles, prefixes, min_sizes)
    return small_buckets.unionByName(split_buckets, allowMissingColumns=True)


def _pair_across_groups(
    buckets: DataFrame, suspects: DataFrame, min_percent: int, block_sketches: int
) -> DataFrame:
    """Return the pairs that share a bucket, are still in different components and pass the sketch filter."""
    registers_per_band = band_width(min_percent / 100)
    n_bands = REGISTERS // registers_per_band

    def generate_candidate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "bucket", *TILE_KEYS):
            names = ("doc_id", "group", "n_shingles", "room", "block")
            ids, group, sizes, max_overlap, block = (
                tile[name].to_numpy() for name in names
            )
            registers = _decode_registers(tile["registers"])
            a, b = np.ix_(
                *(np.flatnonzero(block == tile[side][0].as_py()) for side in TILE_KEYS)
            )
            can_match = (
                np.minimum(max_overlap[a], max_overlap[b]) * (100 + min_percent)
                >= (sizes[a] + sizes[b]) * min_percent
            )
            rows, columns = np.nonzero(
                can_match & (group[a] != group[b]) & ((block[a] != block[b]) | (a < b))
            )
            a, b = a[rows, 0], b[0, columns]
            is_candidate = SketchComparison(
                registers[a], registers[b], sizes[a], sizes[b]
            ).may_reach(min_percent / 100)
            if (band := tile["band"][0].as_py()) is not None:
                # Emit a pair only from its first matching band to avoid duplicates.
                matches = (registers[a] == registers[b])[
                    :, : n_bands * registers_per_band
                ].reshape(-1, n_bands, registers_per_band)
                is_candidate &= matches.all(axis=2).argmax(axis=1) == band
            if is_candidate.any():
                a, b = ids[a[is_candidate]], ids[b[is_candidate]]
                yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    rows = buckets.join(suspects.select("doc_id", "n_shingles", "registers"), "doc_id")
    tiles = into_tiles(
        rows.withColumn("room", F.coalesce("room", "n_shingles")),
        "doc_id",
        block_sketches,
    )
    return map_sorted(
        tiles, ["bucket", *TILE_KEYS], generate_candidate_pairs, _PAIR_SCHEMA
    )


def _verify_pairs(
    pairs: DataFrame, suspects: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    """Materialize the pairs whose exact Jaccard similarity meets the threshold.

    The text of ``a`` (the probe side) is shuffled to the cell of ``b`` (the build side).
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles_by_id, current_cell = {}, None
        for batch in rebatch_by_text_bytes(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            rows = zip(
                *(batch[name].to_pylist() for name in ("cell", "doc_id")),
                batch["partners"],
                pairwise(offsets),
            )
            edges = []
            for cell, doc_id, candidate_ids, (start, end) in rows:
                if cell != current_cell:
                    shingles_by_id, current_cell = {}, cell
                doc_shingles = shingles[start:end]
                if candidate_ids.is_valid:
                    edges += [
                        (doc_id, b)
                        for b in candidate_ids.as_py()
                        if _meets_jaccard_threshold(
                            doc_shingles, shingles_by_id[b], min_percent
                        )
                    ]
                else:
                    shingles_by_id[doc_id] = doc_shingles
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    cell_lookup = suspects.select(F.col("doc_id").alias("b"), "cell")
    probes = pairs.join(cell_lookup, "b").groupBy("cell", F.col("a").alias("doc_id"))
    probes = materialize(probes.agg(F.collect_set("b").alias("partners")), "visits")
    build_ids = probes.select(F.explode("partners").alias("doc_id")).distinct()
    build_docs = suspects.select("cell", "doc_id", "text").join(
        build_ids, "doc_id", "semi"
    )
    probe_docs = probes.join(suspects.select("doc_id", "text"), "doc_id")
    cell_docs = build_docs.unionByName(probe_docs, allowMissingColumns=True)
    edges = materialize(
        map_sorted(
            cell_docs,
            ["cell"],
            verify_batches,
            _PAIR_SCHEMA,
            [F.col("partners").isNotNull()],
        ),
        "links",
    )
    release_materialized(probes)
    return edges


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, min_percent: int
) -> bool:
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return flatten_bytes(column)[0].view(REGISTER_TYPE).reshape(-1, REGISTERS)
