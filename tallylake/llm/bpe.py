"""Byte-pair encoding and decoding of full texts, matching the output of the ``tokenizers`` library.

Each task splits its texts into segments, ``PreTokenizer`` splits the distinct segments into words, and ``MergeTrie``
encodes the words missing from the worker's cache. No shuffle is needed, and the per-worker caches are bounded.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    to_list_array,
    flatten_bytes,
    flatten_list_array,
    lengths_to_offsets,
    slice_by_size,
    slice_by_text_bytes,
)
from tallylake.llm.frames import limit_arrow_batch_size
from tallylake.llm.merge_trie import MergeTrie
from tallylake.llm.splitter import PreTokenizer
from tallylake.llm.vocabulary import read_tokenizer

ENCODE_BATCH_BYTES = 2 << 20
TRIE_WORDS = 2_000
REMEMBERED_BYTES = 24 << 20
_ENTRY_BYTES = 150
# Bytes that a byte-level vocabulary maps to themselves; all others map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full ``text`` without added tokens, truncation or padding.

    A special token's string in the text is encoded as that token. Null text is treated as empty and yields no ids.
    Rows are encoded independently, including duplicates. The tokenizer's words must not span a space that precedes
    a word, which holds for standard byte-level and word-level tokenizers.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"source": _read_supported_tokenizer(tokenizer_file)}
    )

    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, tokenizer_bc)

    return limit_arrow_batch_size(docs).withColumn(
        "token_ids", F.arrow_udf(encode_udf, "array<int>")("text")
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. A null array is treated as empty, and null or
    out-of-vocabulary ids are skipped.
    """
    decoder = TextDecoder(_read_supported_tokenizer(tokenizer_file))

    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield from (
                decoder.decode(id_lists[rows])
                for rows in slice_by_size(sizes, ENCODE_BATCH_BYTES // 4)
            )

    return limit_arrow_batch_size(encoded_df).withColumn(
        "decoded", F.arrow_udf(decode_udf, "string")("token_ids")
    )


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, and add ``packed_ids``, the ids as little-endian 32-bit integers."""
    source = _read_supported_tokenizer(tokenizer_file)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"source": source})
    decoder = TextDecoder(source)
    fields = ("token_ids", "packed_ids", "decoded")

    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_batches(batches, tokenizer_bc):
            packed = [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]
            yield pa.StructArray.from_arrays(
                [id_lists, pa.array(packed, pa.binary()), decoder.decode(id_lists)],
                fields,
            )

    result = F.arrow_udf(
        round_trip_udf, "token_ids array<int>, packed_ids binary, decoded string"
    )("text")
    return limit_arrow_batch_size(docs).withColumns(
        {name: result[name] for name in fields}
    )


def _encode_batches(
    batches: Iterator[pa.Array], tokenizer_bc: Broadcast[dict]
) -> Iterator[pa.ListArray]:
    """Encode text batches. The encoder is stored on the broadcast value so workers reuse its caches across tasks."""
    for texts in batches:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TextEncoder(tokenizer_bc.value["source"])
        for rows in slice_by_text_bytes(texts, ENCODE_BATCH_BYTES):
            ids = tokenizer_bc.value["encoder"].encode(texts[rows])
            # Arrow's allocator would otherwise retain the memory of superseded cache arrays.
            pa.default_memory_pool().release_unused()
            yield ids


class TextDecoder:
    """Decodes batches of token ids."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        vocab = spec["model"]["vocab"] | {
            added["content"]: added["id"] for added in spec["added_tokens"]
        }
        id_to_bytes = dict(
            zip(
                vocab.values(),
                _tokens_to_bytes(vocab) if spec["decoder"] else map(str.encode, vocab),
            )
        )
        # The last entry is a null sentinel for all out-of-vocabulary ids.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._separator = b"" if spec["decoder"] else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        (ids, lengths), size = flatten_list_array(id_lists), len(self._spellings)
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < size), ids, size - 1).astype(np.int32)
        )
        offsets = lengths_to_offsets(lengths)
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(
            to_list_array(tokens, offsets), pa.scalar(self._separator)
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class TextEncoder:
    """Encodes batches of texts, caching segment and word encodings across batches."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        self._splitter = PreTokenizer(spec)
        self._vocabulary = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._trie = MergeTrie(
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        self._special = {
            added["id"]: _pack_ids([added["id"]]) for added in spec["added_tokens"]
        }
        self._pieces, self._words = _ArrowCache(self._encode_pieces), _ArrowCache(
            self._encode_words
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_offsets = flatten_bytes(texts)
        splits = self._splitter.cuts(data, text_offsets)
        segments = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        ids, offsets = flatten_bytes(
            self._pieces(segments.dictionary.cast(pa.string())).take(segments.indices)
        )
        return to_list_array(
            ids.view(np.int32), offsets[np.searchsorted(splits, text_offsets)] // 4
        )

    def _encode_pieces(self, segments: np.ndarray) -> list[bytes]:
        segment_parts = list(map(self._splitter.parts, segments))
        words = sorted(
            set(chain.from_iterable(segment_parts)).difference(self._special)
        )
        encodings = self._words(pa.array(words, pa.string())).to_numpy(
            zero_copy_only=False
        )
        packed = dict(zip(words, encodings)) | self._special
        return [
            packed[parts[0]] if len(parts) == 1 else b"".join(map(packed.get, parts))
            for parts in segment_parts
        ]

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        batches = (
            list(map(self._symbols, words[i : i + TRIE_WORDS]))
            for i in range(0, len(words), TRIE_WORDS)
        )
        return [_pack_ids(ids) for batch in batches for ids in self._trie.encode(batch)]

    def _symbols(self, word: str) -> list[int]:
        symbols = list(
            map(self._vocabulary.get, [*word[:-1], word[-1:] + self._word_end])
        )
        return (
            [symbol for symbol in symbols if symbol is not None]
            if None in symbols
            else symbols
        )


class _ArrowCache:
    """Memoizes a function in Arrow arrays, using a fifth of a dict's memory. Resets on reaching the size limit."""

    def __init__(self, func: Callable[[np.ndarray], list[bytes]]) -> None:
        self._function = func
        self._known = self._nothing = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def __call__(self, distinct: pa.Array) -> pa.Array:
        keys, values = (
            self._known
            if sum(arr.nbytes for arr in self._known) < REMEMBERED_BYTES
            else self._nothing
        )
        matches = pc.index_in(keys, value_set=distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(keys) + np.arange(len(misses))
        computed = pa.array(
            self._function(misses.to_numpy(zero_copy_only=False)), pa.binary()
        )
        self._known = _, values = pa.concat_arrays([keys, misses]), pa.concat_arrays(
            [values, computed]
        )
        return values.take(cache_indices)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _read_supported_tokenizer(path: str) -> str:
    source = read_tokenizer(path)
    spec = json.loads(source)
    model = spec["model"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in flags if any(added.get(flag) for added in spec["added_tokens"])
    ]
    if model.get("type") != "BPE":
        unsupported.append("model")
    if not spec["pre_tokenizer"] or '"add_prefix_space": true' in json.dumps(
        spec["pre_tokenizer"]
    ):
        unsupported.append("pre_tokenizer")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")
    return source


def _tokens_to_bytes(vocab: dict[str, int]) -> list[bytes]:
    """Convert the tokens of a byte-level vocabulary to the raw bytes they represent."""
    remapped = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_map = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    return [
        (
            bytes(map(byte_map.get, token))
            if set(token) <= byte_map.keys()
            else token.encode()
        )
        for token in vocab
    ]
