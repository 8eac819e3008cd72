"""Embedding models that map a text column to a column of fixed-length vectors."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import conv, md5, pandas_udf, substring, transform

from macroframe.functions.arrays import histogram
from macroframe.functions.text import tokens
from macroframe.functions.vectors import unit_length

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]


@dataclass(frozen=True)
class EmbeddingModel:
    """``embed`` maps text to ``array<float>`` of length ``dimensions``, or to null if it has no vector."""

    dimensions: int
    embed: Callable[[Column], Column]


def hashed_token_model(dimensions: int = 64) -> EmbeddingModel:
    """Create an offline feature hashing model that returns L2-normalized token counts (Weinberger et al., 2009).

    It captures token overlap, not semantic similarity, and runs in the JVM without a shuffle.
    """

    def hash_to_bucket(token: Column) -> Column:
        return (
            conv(substring(md5(token), 1, 8), 16, 10).cast("bigint") % dimensions
        ).cast("int")

    def embed(text: Column) -> Column:
        return unit_length(
            histogram(transform(tokens(text), hash_to_bucket), dimensions)
        )

    return EmbeddingModel(dimensions, embed)


def python_embedding_model(
    load_encoder: Callable[[], Encoder], dimensions: int, batch_size: int = 256
) -> EmbeddingModel:
    """Wrap a Python model, or a client for a hosted model, in a pandas UDF.

    ``load_encoder`` is called once per task. The encoder receives up to ``batch_size`` distinct, non-empty
    texts per call and must return their vectors in the same order.
    """

    def encode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = load_encoder()
        for texts in batches:
            unique_texts = [text for text in texts.dropna().unique() if text]
            vectors = {}
            for start in range(0, len(unique_texts), batch_size):
                chunk = unique_texts[start : start + batch_size]
                vectors.update(zip(chunk, encode(chunk), strict=True))
            yield pd.Series([vectors.get(text) for text in texts], dtype=object)

    return EmbeddingModel(
        dimensions, lambda text: pandas_udf(encode_batches, "array<float>")(text)
    )
