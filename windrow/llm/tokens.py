"""Tokenize documents and split them into pieces that fit a model's context window."""

import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from windrow.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_parent_indices,
    batch_slices,
    concat_ranges,
    to_binary,
)
from windrow.llm.frames import text_batch_slices

# Each distinct word is looked up only once per batch of this size.
_BROADCAST_BYTES = 4 * 2**20

# Each task caches the words it has encoded and clears the cache once it exceeds this size.
_CACHE_BYTES = 24 * 2**20

# The tokenizer's output objects are large, so keep its input batches small.
_ENCODE_BATCH_BYTES = 2**12

_WORD_TERMINATORS = ".,\n"

# UTF-8 lead bytes of the characters that count as whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: Path | str,
    max_tokens: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text with a `tokenizers` file, append `eos_token_id`, and split it into pieces.

    Every piece has `max_tokens` tokens, except a document's first, which may be shorter. Each
    output row has the document id, the zero-based `piece` index, `start` (its token offset),
    `length` and `ids` (little-endian uint32).

    Null or empty text yields one piece containing only `eos_token_id`, and text is never truncated.
    Ids may be null or duplicated, other columns are ignored, and empty input yields empty output.
    """
    if max_tokens < 1:
        raise ValueError(f"A piece needs room for a token, not {max_tokens}")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer_json.value)
        for batch in batches:
            row_offset = 0
            for ids, counts in encoder.encode(batch[1]):
                ids_with_eos = np.insert(ids, np.cumsum(counts), eos_token_id)
                doc_indices, pieces = _split_into_pieces(
                    ids_with_eos, counts + 1, max_tokens
                )
                yield pieces.add_column(
                    0, id_column, batch[0].take(row_offset + doc_indices)
                )
                row_offset += len(counts)

    texts = docs.select(id_column, text_column)
    return texts.mapInArrow(
        tokenize_batches,
        StructType([texts.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


class CachingEncoder:
    """Tokenizer wrapper that produces the same ids as encoding whole texts, several times faster.

    Byte-level BPE never merges across the start of a word or into the punctuation after it. For
    such tokenizers, texts are split at those boundaries and a chunk is only encoded on a cache
    miss. The cache of chunks and ids persists across calls until it exceeds `cache_bytes`.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = _CACHE_BYTES):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _encodes_words_independently(self._tokenizer)
        self._separator = _separator(self._tokenizer)
        self._remembered_bytes = cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text token counts for each batch of texts."""
        if not self._by_words:
            yield from (
                self._encode_each(texts[part]) for part in text_batch_slices(texts)
            )
            return
        for batch in (
            texts[part] for part in text_batch_slices(texts, _BROADCAST_BYTES)
        ):
            chunks, text_offsets = zip(
                *(
                    _split_at_token_boundaries(batch[part])
                    for part in text_batch_slices(batch)
                )
            )
            dict_encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
            starts, lengths = self._remember(dict_encoded.dictionary)
            index_groups = np.split(
                dict_encoded.indices.to_numpy(), np.cumsum([*map(len, chunks)])
            )
            for indices, offsets in zip(index_groups, text_offsets):
                counts = lengths[indices]
                ids = self._ids[concat_ranges(starts[indices], counts)]
                yield ids, np.diff(lengths_to_offsets(counts)[offsets])

    def _remember(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache these distinct chunks and return each one's cache offset and token count."""
        if (
            self._known.nbytes + self._ids.nbytes + self._bounds.nbytes
            > self._remembered_bytes
        ):
            self._forget()
        chunk_indices = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids, lengths = self._encode_together(misses)
        self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(lengths))
        self._known, self._ids = pa.concat_arrays([self._known, misses]), np.append(
            self._ids, ids
        )
        return (
            self._bounds[cache_indices],
            self._bounds[cache_indices + 1] - self._bounds[cache_indices],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _encode_together(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_each`, but first join the chunks with a separator token if that is safe."""
        separator = self._separator
        if separator is None or pc.match_substring(chunks, separator).true_count:
            return self._encode_each(chunks)
        data, offsets = from_binary(
            pc.binary_join_element_wise(chunks, b"", separator.encode())
        )
        batch_bounds = [
            0,
            *(
                part.stop
                for part in batch_slices(np.diff(offsets), _ENCODE_BATCH_BYTES)
            ),
        ]
        ids, _ = self._encode_each(to_binary(data, offsets[batch_bounds]))
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(separator)
        )
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, "<u4")], []
        for part in text_batch_slices(texts, _ENCODE_BATCH_BYTES):
            raw = (
                texts[part]
                .cast(pa.large_binary())
                .fill_null(b"")
                .to_numpy(zero_copy_only=False)
            )
            decoded = [text.decode(errors="replace") for text in raw]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
            lengths += map(len, id_lists)
        return np.concatenate(ids), np.array(lengths, np.int64)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    crosses_boundaries = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(_WORD_TERMINATORS + " ")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and tokenizer.normalizer is None
        and not (pre_tokenizer.add_prefix_space or crosses_boundaries)
    )


def _separator(tokenizer: Tokenizer) -> str | None:
    """Return the tokenizer's only added token if it is ASCII and cannot overlap itself.

    Chunks separated by this token are encoded independently.
    """
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if (
        len(added_tokens) == 1
        and added_tokens[0].isascii()
        and added_tokens[0][0] not in added_tokens[0][1:]
    ):
        return added_tokens[0]
    return None


def _split_at_token_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where no token can cross. Return the chunks and each text's chunk offset."""
    data, text_offsets = from_binary(texts)
    content = data.tobytes()

    def match_bytes(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(code in byte_values for code in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~match_bytes(_WHITESPACE_LEAD_BYTES)[
        1:
    ]
    is_letter = match_bytes(string.ascii_letters.encode())
    is_boundary[1:-1] |= is_letter[:-1] & match_bytes(_WORD_TERMINATORS.encode())[1:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _split_into_pieces(
    ids: np.ndarray, counts: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Split token ids into pieces. Return each piece's document index and the pieces."""
    piece_counts = -(-counts // max_tokens)
    doc_indices = lengths_to_parent_indices(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(counts), piece_counts)
    ends = (
        counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    pieces = {
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": to_binary(ids, lengths_to_offsets(lengths)),
    }
    return doc_indices, pa.record_batch(pieces)
