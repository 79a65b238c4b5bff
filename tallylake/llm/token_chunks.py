"""Texts as a stored table of numbered tokens, so that many passes need to split and locate them only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.llm.contexts import Contexts, Lexicon, Locator, chunks, tokens_of
from tallylake.llm.keys import regroup
from tallylake.llm.packets import pack, unpack
from tallylake.session import OPEN_FILES_SETTING, SETTINGS, session_defaults
from tallylake.sources.storage import materialize, materialize_bucketed

_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class Chunk(NamedTuple):
    """Some whole texts. Each token has its code among the ``words`` and its node, each text its length and owner."""

    words: np.ndarray
    codes: np.ndarray
    nodes: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray


def store_packets(rows: DataFrame, label: str) -> DataFrame:
    """Store rows of several megabytes each. By default, a reader would have to hold up to a hundred at once."""
    with session_defaults(rows.sparkSession, _SMALL_ROW_GROUPS):
        return materialize(rows, label)


def store_dealt_packets(
    rows: DataFrame, label: str, key: str, partitions: int
) -> DataFrame:
    """Store such rows so that they stay dealt into their partitions by the key. The writers stream without sorting."""
    with session_defaults(
        rows.sparkSession,
        {**_SMALL_ROW_GROUPS, OPEN_FILES_SETTING: SETTINGS[OPEN_FILES_SETTING]},
    ):
        return materialize_bucketed(rows, label, key, partitions)


def store_chunks(texts: DataFrame, contexts: Contexts, lexicon: Lexicon) -> DataFrame:
    """Store every ``text`` with its 64-bit ``owner``. The words of the lexicon have the first codes in all chunks."""
    shared = texts.sparkSession.sparkContext.broadcast(tuple(contexts))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locate = Locator(Contexts(*shared.value))
        for batch in chunks(batches):
            tokens, lengths = tokens_of(batch["text"])
            codes, words = pd.factorize(
                np.concatenate([lexicon.words, tokens]), size_hint=len(tokens) // 8
            )
            rare = words[len(lexicon.words) :]
            codes = codes[len(lexicon.words) :]
            owners = batch["owner"].to_numpy()
            surprises = locate(tokens, np.arange(len(tokens))) ^ _likely_nodes(
                codes, lexicon
            )
            packet = pack(rare, codes, surprises, lengths, owners.view(np.uint64))
            yield pa.record_batch({"packet": [packet]})

    return store_packets(
        texts.select("text", "owner").mapInArrow(encode, "packet binary"),
        "token-chunks",
    )


def read_chunks(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[Chunk]:
    for packet in (packet for batch in batches for packet in batch["packet"]):
        rare, codes, surprises, lengths, owners = unpack(packet.as_py(), narrow=True)
        nodes = surprises ^ _likely_nodes(codes, lexicon)
        words = np.concatenate([lexicon.words, rare.view(np.uint64)])
        yield Chunk(words, codes, nodes, lengths.astype(np.int64), owners)


def packets_by_key(
    stored: Iterator[Chunk], pieces: Callable[[Chunk], Iterator[tuple]], waves: int
) -> Iterator[tuple[int, bytes]]:
    """Pack the chunks' pieces by their keys. A wave has only its share of a chunk, so it joins as many chunks."""
    for first in stored:
        together = chain([first], islice(stored, waves - 1))
        for key, arrays in regroup(chain.from_iterable(map(pieces, together))):
            yield key, pack(*arrays)


def _likely_nodes(codes: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Each token's node if only the word before it counts. What differs from that packs better than the nodes."""
    before = np.roll(codes, 1)
    known = np.uint32(lexicon.n_frequent)
    return (before.astype(np.min_scalar_type(known)) + 1) * (before < known)
