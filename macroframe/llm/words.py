"""Tokenize a batch of texts into a flat array of 64-bit word hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from macroframe.llm.batches import repeat_indices

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_CASE_FOLD_TABLE = bytes(
    (
        byte
        if byte > 127
        else ord(
            chr(byte).lower()
            if chr(byte) in string.ascii_letters + string.digits
            else " "
        )
    )
    for byte in range(256)
)

# SplitMix64 increment and multipliers (Steele, Lea and Flood 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def fold(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace ASCII punctuation and control characters with spaces."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pa.array(
        [text.translate(_CASE_FOLD_TABLE) for text in encoded], pa.large_binary()
    ).view(pa.large_string())


@dataclass(frozen=True)
class Words:
    """Word ``counts`` per text, plus each word's hash, text index (``owner``) and position in that text (``place``)."""

    counts: np.ndarray
    hashes: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and hash each word."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary())
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        token_ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[token_ids]
        counts = np.bincount(
            tokens.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
        )
        return cls(counts, hashes[token_ids[is_word]], *repeat_indices(counts))

    def remaining(self, positions: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words from each position to the end of its text, inclusive."""
        return self.counts[self.owner[positions]] - self.place[positions]

    def grams(self, size: int) -> np.ndarray:
        """Hash the k-gram of ``size`` words starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        gram_hashes = self.hashes.copy()
        for offset in range(1, size):
            gram_hashes *= GOLDEN_GAMMA
            gram_hashes[:-offset] += self.hashes[offset:] * (
                remaining[:-offset] > offset
            )
        return mix64(gram_hashes)
