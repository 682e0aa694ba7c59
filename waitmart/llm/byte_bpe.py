"""Byte-level BPE encoding and decoding, with merges vectorized over padded matrices.

Each batch of about 1 MB of text is pre-tokenized into pieces. The distinct pieces are bucketed by
length, one matrix per bucket. At each step, every row merges its leftmost lowest-rank pair and
shifts the remaining symbols left. Rows with no merges remaining are removed from the matrix.
"""

import base64
import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from waitmart.llm.batches import SLICE_BYTES, map_texts, slice_by_size
from waitmart.llm.documents import with_struct_fields
from waitmart.llm.merging import GONE, PairRanks, merge_in_place

# Pre-tokenization pattern expected by the public rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added in Unicode 17 and 18. Encoders built on Unicode 16, such as tiktoken,
# split them as unassigned code points, which affects the resulting token ids.
_RECENT_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_UNASSIGNED = "\uffff"
# Merge cost is quadratic in row width, so the rare pieces beyond the largest bucket use a heap.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 1024)
_NO_RANK = np.iinfo(np.int32).max


def encode(documents: DataFrame, codec: "ByteBpe") -> DataFrame:
    """Add or replace ``token_ids``, encoding special-token strings as ordinary text.

    Null and empty texts produce an empty array, and no text is truncated. Rows are encoded
    independently without a shuffle; duplicate rows and all other columns are preserved.
    """
    return documents.withColumn("token_ids", map_texts(codec.encode, "array<int>"))


def decode(encoded: DataFrame, codec: "ByteBpe") -> DataFrame:
    """Add or replace ``decoded``, the bytes of ``token_ids``, which may not be valid UTF-8.

    A null or empty array decodes to empty bytes. One with a null or unknown id decodes to null.
    """

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                codec.decode,
                slice_by_size(batch, pc.list_value_length(batch), SLICE_BYTES // 4),
            )

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(documents: DataFrame, codec: "ByteBpe") -> DataFrame:
    """Encode and decode in a single pass, also adding ``ids_sha256``.

    The checksum covers the token ids in the training-file format: 32-bit little-endian integers.
    """

    def round_trip(texts: list[bytes]) -> pa.Array:
        ids = codec.encode(texts)
        packed_ids = ids.values.to_numpy().astype("<u4")
        offsets = ids.offsets.to_pylist()
        checksums = [
            hashlib.sha256(packed_ids[start:end]).hexdigest()
            for start, end in zip(offsets, offsets[1:])
        ]
        columns = ids, pa.array(checksums, pa.string()), codec.decode(ids)
        return pa.StructArray.from_arrays(
            columns, ["token_ids", "ids_sha256", "decoded"]
        )

    return_type = "token_ids array<int>, ids_sha256 string, decoded binary"
    return with_struct_fields(documents, map_texts(round_trip, return_type))


class ByteBpe:
    """Byte-level BPE codec loaded from a file with one base64 token and its rank (id) per line."""

    def __init__(self, rank_file: str | Path, split_pattern: str = SPLIT_PATTERN):
        lines = map(
            bytes.split, filter(None, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(split_pattern)
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._padding = len(self._tokens)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = np.array(
            [
                (ranks[token[:split_at]], ranks[token[split_at:]], rank)
                for token, rank in ranks.items()
                for split_at in range(1, len(token))
                if token[:split_at] in ranks and token[split_at:] in ranks
            ],
            np.int32,
        ).reshape(-1, 3)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        strings = pa.array(texts, pa.binary()).view(pa.string())
        has_recent_chars = pc.match_substring_regex(
            strings, _RECENT_CHARACTERS
        ).to_pylist()
        pieces_per_text = list(map(self._split, texts, has_recent_chars))
        pieces = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.binary()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        piece_offsets = np.cumsum([0, *map(len, pieces_per_text)])
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        token_lists = _to_list_array(
            tokens, pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return pc.binary_join(token_lists, pa.scalar(b""))

    def _split(self, text_bytes: bytes, has_recent_chars: bool) -> list[str]:
        text = text_bytes.decode(errors="replace")
        if not has_recent_chars:
            return self._pattern.findall(text)
        masked_text = regex.sub(_RECENT_CHARACTERS, _UNASSIGNED, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_token = vocab_ids >= 0
        piece_indices = [np.flatnonzero(is_token)]
        results = [
            _to_list_array(vocab_ids[is_token], np.ones(is_token.sum(), np.int32))
        ]

        offsets = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1)
        lengths = np.diff(offsets)
        symbols = self._byte_ids[
            np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
        ]
        buckets = np.where(is_token, -1, np.searchsorted(BUCKET_WIDTHS, lengths))
        for bucket, width in enumerate(BUCKET_WIDTHS):
            members = np.flatnonzero(buckets == bucket)
            columns = np.arange(width)
            matrix = symbols.take(offsets[members, None] + columns, mode="clip")
            matrix[columns >= lengths[members, None]] = self._padding
            for rows, padded_ids in self._merge_rows(matrix):
                token_mask = padded_ids != self._padding
                piece_indices.append(members[rows])
                results.append(
                    _to_list_array(padded_ids[token_mask], token_mask.sum(axis=1))
                )

        piece_indices.append(np.flatnonzero(buckets == len(BUCKET_WIDTHS)))
        long_piece_ids = [
            self._merge_long(symbols[offsets[i] : offsets[i + 1]])
            for i in piece_indices[-1]
        ]
        results.append(pa.array(long_piece_ids, pa.list_(pa.int32())))
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(piece_indices)))

    def _merge_rows(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges, yielding the indices and padded token ids of rows as they finish."""
        # A trailing padding column gives every symbol a right neighbour and, by wrapping around,
        # gives the first symbol a left neighbour.
        matrix = np.pad(matrix, ((0, 0), (0, 1)), constant_values=self._padding)
        ranks = self._pairs.ranks(matrix, np.roll(matrix, -1, axis=1))
        row_ids = np.arange(len(matrix))
        while len(row_ids):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(row_ids)), merge_pos]
            if not (active := merged_ids != _NO_RANK).all():
                yield row_ids[~active], matrix[~active]
                row_ids, matrix, ranks, merge_pos, merged_ids = (
                    values[active]
                    for values in (row_ids, matrix, ranks, merge_pos, merged_ids)
                )
            prefix_mask = np.arange(matrix.shape[1] - 1) <= merge_pos[:, None]
            matrix = np.where(prefix_mask, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(prefix_mask, ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(row_ids))
            matrix[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos] = self._pairs.ranks(
                merged_ids, matrix[rows, merge_pos + 1]
            )
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                matrix[rows, merge_pos - 1], merged_ids
            )

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        symbols = piece.tolist()
        merge_in_place(symbols, self._ranks_by_left, range(len(self._tokens)))
        return [symbol for symbol in symbols if symbol != GONE]

    @cached_property
    def _pairs(self) -> "_PairTable":
        return _PairTable(*self._merges.T)

    @cached_property
    def _ranks_by_left(self) -> PairRanks:
        ranks = [{} for _ in range(len(self._tokens))]
        for left, right, rank in self._merges.tolist():
            ranks[left][right] = rank
        return ranks


class _PairTable:
    """Hash table mapping token id pairs to merge ranks, with vectorized linear probing."""

    _FREE = -1

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(2**self._bits, self._FREE, np.int64)
        self._ranks = np.full(2**self._bits, _NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left.ravel(), right.ravel())
        collisions = np.flatnonzero(self._holds_other(slots, keys))
        while len(collisions):
            slots[collisions] = self._next(slots[collisions])
            collisions = collisions[
                self._holds_other(slots[collisions], keys[collisions])
            ]
        return self._ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> 64 - self._bits).view(np.int64)

    def _holds_other(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys[slots]
        return (stored_keys != keys) & (stored_keys != self._FREE)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
