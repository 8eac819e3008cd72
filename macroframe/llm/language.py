"""Language identification by kernel ridge regression on a string kernel (Ionescu, Popescu and Cahill 2016).

The *spectrum* of a text is the set of its character n-grams of every length up to ``order``. The kernel of two texts
is the number of n-grams they share, divided by the geometric mean of their spectrum sizes. A one-vs-rest regression
is fitted per language, using the Nystroem approximation over a set of landmark texts (Williams and Seeger 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from macroframe.llm.batches import BroadcastObject, apply_kernel, split_by_size
from macroframe.llm.expressions import nested_literal, sanitize_text
from macroframe.llm.sampling import OVERSAMPLING_FACTOR, uniform
from macroframe.llm.words import GOLDEN_GAMMA
from macroframe.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_MODEL_BYTES = 512 << 20
MATRIX_CELLS = 1 << 20
FITTING_TASKS = 8

_LETTER = regex.compile(r"\p{L}")


def extract_ngram_codes(text: str, order: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit n-gram hashes of a text, lowercased and padded with a space on each side."""
    characters = (
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        + 1
    )
    ngrams = [characters]
    for length in range(1, order):
        ngrams.append(ngrams[-1][:-1] * GOLDEN_GAMMA + characters[length:])
    codes = np.concatenate(ngrams)
    codes.sort()
    return codes[np.concatenate([[True], codes[1:] != codes[:-1]])]


def _lookup_ngram_indices(vocabulary: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the indices of n-grams in a sorted vocabulary, skipping out-of-vocabulary n-grams."""
    indices = np.minimum(np.searchsorted(vocabulary, ngrams), len(vocabulary) - 1)
    return indices[vocabulary[indices] == ngrams]


class Landmarks:
    """A bit matrix recording which n-grams occur in each landmark text."""

    def __init__(self, texts: list[str], order: int, n_languages: int):
        spectra = [extract_ngram_codes(text, order) for text in texts]
        self.order, self.count = order, len(texts)
        self.vocabulary = np.unique(np.concatenate(spectra))
        if (
            len(self.vocabulary) * (8 + self.count / 8 + 4 * n_languages)
            > MAX_MODEL_BYTES
        ):
            raise ValueError(
                "the model would be too large to broadcast; use fewer landmarks or a lower order"
            )
        self._scales = np.array([len(ngrams) for ngrams in spectra]) ** -0.5
        self._bits = np.zeros((len(self.vocabulary), -(-self.count // 8)), np.uint8)
        for index, ngrams in enumerate(spectra):
            self._bits[_lookup_ngram_indices(self.vocabulary, ngrams), index // 8] |= (
                0x80 >> index % 8
            )

    def kernel(self, text: str) -> np.ndarray:
        """Compute the kernel between a text and each landmark."""
        ngrams = extract_ngram_codes(text, self.order)
        shared_ngrams = np.unpackbits(
            self._bits[_lookup_ngram_indices(self.vocabulary, ngrams)],
            axis=1,
            count=self.count,
        )
        return (
            shared_ngrams.sum(axis=0, dtype=np.uint32)
            * self._scales
            / np.sqrt(len(ngrams))
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights that give the same scores."""
        weights = np.zeros((len(self.vocabulary), coefficients.shape[1]), np.float32)
        for index, row in enumerate(coefficients * self._scales[:, None]):
            weights[self._bits[:, index // 8] & (0x80 >> index % 8) > 0] += row
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over character n-grams.

    Scores are ``(presence @ landmarks.T) @ coefficients``; ``weights`` precomputes ``landmarks.T @ coefficients``.
    """

    languages: tuple[str, ...]
    order: int
    vocabulary: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        presence = np.zeros((len(texts), len(self.vocabulary)), np.float32)
        for row, text in zip(presence, texts):
            ngrams = extract_ngram_codes(text, self.order)
            row[_lookup_ngram_indices(self.vocabulary, ngrams)] = len(ngrams) ** -0.5
        return presence @ self.weights

    def predict(self, batch: pa.Array) -> dict[str, object]:
        texts = batch.to_pylist()
        labels = np.full(len(texts), UNDETERMINED, object)
        best_scores = np.zeros(len(texts))
        valid_indices = [
            index
            for index, text in enumerate(texts)
            if self.languages and _LETTER.search(text)
        ]
        for part in split_by_size(
            np.full(len(valid_indices), len(self.vocabulary)), MATRIX_CELLS
        ):
            scores = self.scores([texts[index] for index in valid_indices[part]])
            labels[valid_indices[part]] = [
                self.languages[index] for index in scores.argmax(axis=1)
            ]
            best_scores[valid_indices[part]] = scores.max(axis=1).clip(0, 1)
        return {"lang_pred": labels, "score": best_scores.round(4)}


def train_language_model(
    labeled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    row_id: str = "doc_id",
    rows_per_language: int = 1000,
    landmarks: int = 512,
    order: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on at most ``rows_per_language`` full texts per language, sampled by the hash of ``row_id``.

    The ``landmarks`` are split evenly across languages. Rows with no label or no letters are ignored, and rows are
    deduplicated by label and id. If no training rows remain, the returned model has no languages.
    """
    df = labeled_df.select(
        col(label).cast("string").alias("label"),
        sanitize_text(text).alias("text"),
        uniform(row_id).alias("draw"),
    )
    sample = _sample_per_label(
        df.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}")),
        rows_per_language,
    )
    languages = tuple(
        sorted(name for (name,) in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (), order, np.empty(0, np.uint64), np.empty((0, 0), np.float32)
        )

    landmarks_df = sample.filter(col("place") <= max(1, landmarks // len(languages)))
    texts = sorted({row.text for row in landmarks_df.select("text").collect()})
    basis = Landmarks(texts, order, len(languages))
    moments = _compute_normal_equations(sample, basis, languages)
    gram_matrix = moments[:, : basis.count]
    targets = moments[:, basis.count :]
    penalty = ridge * np.array([basis.kernel(landmark) for landmark in texts])
    coefficients = np.linalg.lstsq(gram_matrix + penalty, targets, rcond=1e-12)[0]
    return LanguageModel(languages, order, basis.vocabulary, basis.fold(coefficients))


def _sample_per_label(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows per label. Large labels are downsampled map-side so only the sample is shuffled."""
    label_stats = (
        df.groupBy("label")
        .agg(F.count("*"), F.min("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_stats) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    thresholds = nested_literal(
        {
            name: min_draw + OVERSAMPLING_FACTOR * size / count
            for name, count, min_draw in label_stats
        },
        "map<string,double>",
    )
    sampled = df.filter(col("draw") <= thresholds[col("label")])
    deduplicated = sampled.groupBy("label", "draw").agg(F.min("text").alias("text"))
    ranked = deduplicated.withColumn(
        "place", row_number().over(Window.partitionBy("label").orderBy("draw"))
    )
    return materialize(ranked.filter(col("place") <= size), long_rows=True)


def _compute_normal_equations(
    sample: DataFrame, basis: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute ``K.T @ [K, Y]`` for the sample's kernel matrix ``K`` and its one-vs-rest targets ``Y``."""
    broadcast_basis = BroadcastObject(sample.sparkSession, basis)
    shape = basis.count, basis.count + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.array(
                [broadcast_basis.value.kernel(text.as_py()) for text in batch["text"]]
            )
            targets = np.array(
                [
                    [label == language for language in languages]
                    for label in batch["label"].to_pylist()
                ]
            )
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.select("text", "label")
        .repartition(FITTING_TASKS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the highest regression score clipped to [0, 1].

    Ties go to the language whose name sorts first. A text that is null or has no letters gets ``und`` with score 0,
    as does every text if the model has no languages. Duplicate rows and other columns follow the package conventions.
    """
    broadcast_model = BroadcastObject(docs.sparkSession, model)
    return apply_kernel(
        docs,
        sanitize_text(text),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
