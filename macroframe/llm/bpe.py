"""Byte-level BPE tokenization using a SentencePiece model built directly from a ranks file.

SentencePiece merges characters in descending score order. Mapping each byte to a character, using the negative rank
as the score and disabling normalization makes this equivalent to byte-level BPE. No training is involved.
"""

import base64
import os
import struct
from array import array
from collections.abc import Mapping
from functools import cached_property
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macroframe.llm.batches import apply_kernel, to_list_array
from macroframe.llm.expressions import sanitize_text

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern used to build the vocabulary; tokens never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b so no piece contains whitespace or other characters that SentencePiece treats specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Scores are 32-bit floats, which represent integers exactly up to this limit.
MAX_RANK = 1 << 24
MAX_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 160


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one base64 token and rank per line. The default file is in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece ``ModelProto``. Piece ``i`` is the token of rank ``i``; the unknown piece is last."""
    tokens = sorted(filter(None, ranks), key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(min(len(tokens), MAX_RANK))):
        raise ValueError(
            f"ranks must count from 0 without gaps or ties, and stay below {MAX_RANK}"
        )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, piece_type),
        )

    # Field numbers and enum values come from sentencepiece_model.proto.
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        encode_piece(_token_to_piece(token), float(-rank), normal)
        for rank, token in enumerate(tokens)
    ]
    trainer = _encode_field(3, bpe) + _encode_field(40, len(tokens))
    add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces = (
        _encode_field(number, 0) for number in (3, 4, 5)
    )
    normalizer = (
        _encode_field(1, b"identity")
        + add_dummy_prefix
        + remove_extra_whitespaces
        + escape_whitespaces
    )
    return b"".join(
        [
            *pieces,
            encode_piece("<unk>", 0.0, unknown),
            _encode_field(2, trainer),
            _encode_field(3, normalizer),
        ]
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_field(number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


class _Codec:
    """Per-task encoder and decoder. Sent to executors as the serialized model; caches recent pre-token encodings."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._model = serialize_model(ranks)
        self._pattern = regex.compile(pattern)
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        return {
            self._processor.id_to_piece(index): index
            for index in range(self._processor.unk_id())
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            [
                piece.translate(_CHAR_TO_BYTE).encode("latin-1")
                for piece in self._piece_ids
            ],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._memo_bytes > MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        pre_tokenized = [self._pattern.findall(text) for text in texts.to_pylist()]
        self._learn(
            list(
                set(
                    filterfalse(
                        self._memo.__contains__, chain.from_iterable(pre_tokenized)
                    )
                )
            )
        )
        packed = [
            b"".join(map(self._memo.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]
        ids = np.frombuffer(b"".join(packed), np.intc)
        return to_list_array(
            pa.array(ids), np.fromiter(map(len, packed), np.int64) // ids.itemsize
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        return pc.binary_join(
            to_list_array(tokens, pc.list_value_length(ids).fill_null(0).to_numpy()),
            b"",
        )

    def _learn(self, pre_tokens: list[str]) -> None:
        """Encode and cache pre-tokens. Those in the vocabulary map to one id, even if no merges produce them."""
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        for pre_token, piece, ids in zip(
            pre_tokens, pieces, self._processor.encode(pieces, num_threads=1)
        ):
            piece_id = self._piece_ids.get(piece)
            self._memo[pre_token] = array(
                "i", ids if piece_id is None else [piece_id]
            ).tobytes()
        self._memo_bytes += _CACHE_ENTRY_BYTES * len(pieces) + 3 * sum(map(len, pieces))


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. With ``round_trip``, also add ``decoded``, the ids decoded back to bytes.

    Special tokens are treated as ordinary text. Tied merges are applied leftmost first. A null or empty text has
    no tokens. Duplicate rows and other columns follow the package conventions.
    """
    codec = _Codec(ranks, pattern)

    def encode_batch(texts: pa.Array) -> dict[str, object]:
        ids = codec.encode(texts)
        decoded = codec.decode(ids) if round_trip else None
        return {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids),
            "decoded": decoded,
        }

    output_schema = "token_ids array<int>, n_tokens bigint" + (
        ", decoded binary" if round_trip else ""
    )
    return apply_kernel(docs, sanitize_text(text), encode_batch, output_schema)


def decode_tokens(
    df: DataFrame, ranks: Mapping[bytes, int], ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column: empty bytes for a null list, null if any id is null or unknown."""
    codec = _Codec(ranks)
    return apply_kernel(
        df, col(ids), lambda batch: {"decoded": codec.decode(batch)}, "decoded binary"
    )
