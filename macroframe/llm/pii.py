"""Detect PII by generating candidate spans, scoring them with boosted trees and applying calibrated thresholds."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from macroframe.llm import boosting
from macroframe.llm.batches import apply_kernel, iter_batch_slices
from macroframe.llm.expressions import sanitize_text
from macroframe.llm.pii_candidates import KINDS, Candidate, generate_candidates
from macroframe.llm.sampling import bounded_sample, uniform
from macroframe.sources.scratch import materialize

_SPANS_SCHEMA = (
    "array<struct<start:int,end:int,kind:string,probability:double,certain:boolean>>"
)
_LABELLED_SCHEMA = (
    "features array<float>, kind string, target boolean, source bigint, start bigint"
)
_THRESHOLDS = sorted(np.arange(1, 20) / 20, key=lambda threshold: abs(threshold - 0.5))


@dataclass(frozen=True)
class PiiModel:
    """A boosted tree classifier for PII candidates.

    ``calibration`` holds the slope and offset applied to the margins, and ``thresholds`` a probability cutoff per kind.
    """

    trees: list[boosting.Tree]
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        slope, offset = self.calibration
        return boosting.sigmoid(
            slope * boosting.predict_margins(self.trees, features) + offset
        )

    def detect(self, texts: pa.Array) -> list[list[dict]]:
        candidates, features = generate_candidates(texts)
        accepted = defaultdict(list)
        for candidate, probability in zip(
            candidates, self.probabilities(features).tolist() if candidates else []
        ):
            if candidate.certain or probability > self.thresholds[candidate.kind]:
                accepted[candidate.row].append((candidate, probability))
        return [
            _resolve_overlaps(accepted[row]) if row in accepted else []
            for row in range(len(texts))
        ]


def train_pii_model(
    examples: DataFrame,
    max_candidates: int = 30_000,
    trees: int = 40,
    depth: int = 5,
    recall_weight: float = 2.0,
) -> PiiModel:
    """Train on annotated examples: ``text``, and ``spans`` with the ``kind``, ``start`` and ``end`` of all PII.

    Candidates are generated in Spark and sampled by hash, up to ``max_candidates``. A candidate is positive if it
    exactly matches an annotated span. A quarter of the texts is held out to calibrate probabilities and tune each
    kind's threshold by F-beta score, with ``recall_weight`` as beta; ties go to the threshold closest to 0.5.
    Null texts and spans are treated as empty, and duplicate rows count once per occurrence. With no examples, the
    model accepts only candidates marked ``certain``.
    """
    input_df = examples.select(
        sanitize_text("text").alias("text"), "spans", xxhash64("text").alias("source")
    )
    labelled_df = materialize(input_df.mapInArrow(_label_candidates, _LABELLED_SCHEMA))
    sample = bounded_sample(
        labelled_df, uniform(*labelled_df.columns), max_candidates
    ).toArrow()
    kinds, targets, sources = (
        sample[name].to_numpy() for name in ("kind", "target", "source")
    )
    held_out = sources % 4 == 0
    if held_out.all() or not held_out.any():
        return PiiModel([], np.zeros(2), dict.fromkeys(KINDS, 1.0))

    features = np.stack(sample["features"].to_numpy())
    ensemble = boosting.fit_boosted_trees(
        features[~held_out], targets[~held_out], trees, depth
    )
    kinds, targets, margins = (
        kinds[held_out],
        targets[held_out],
        boosting.predict_margins(ensemble, features[held_out]),
    )
    slope, offset = calibration = boosting.calibrate(margins, targets)
    probabilities = boosting.sigmoid(slope * margins + offset)
    thresholds = {
        k: _best_threshold(
            probabilities[kinds == k], targets[kinds == k], recall_weight
        )
        for k in KINDS
    }
    return PiiModel(ensemble, calibration, thresholds)


def find_pii(
    docs: DataFrame, model: PiiModel, text: str = "text", redact: bool = True
) -> DataFrame:
    """Add ``pii`` and, if ``redact`` is set, ``redacted``: the text with each span replaced by a tag like ``[EMAIL]``.

    ``pii`` lists spans in text order, with ``start``, exclusive ``end`` (in code points), ``kind``, ``probability``
    and ``certain``. Spans marked ``certain`` are always kept, and may overlap if their kinds differ. The rest are
    considered by descending probability (ties go to the longest, then the earliest) and kept if they include a
    character not yet covered. Null or empty text has no spans and is redacted to an empty string. Duplicate rows and
    other columns follow the package conventions.
    """

    def detect(texts: pa.Array) -> dict[str, object]:
        spans = model.detect(texts)
        return {
            "pii": spans,
            "redacted": (
                list(map(_redact_spans, texts.to_pylist(), spans)) if redact else None
            ),
        }

    return apply_kernel(
        docs,
        sanitize_text(text),
        detect,
        f"pii {_SPANS_SCHEMA}" + (", redacted string" if redact else ""),
    )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in iter_batch_slices(full_batch["text"])
    ):
        candidates, features = generate_candidates(batch["text"])
        annotations = enumerate(batch["spans"].to_pylist())
        ground_truth = {
            (row, s["start"], s["end"], s["kind"])
            for row, spans in annotations
            for s in spans or []
            if s
        }
        if candidates:
            columns = {
                "features": list(features),
                "kind": [candidate.kind for candidate in candidates],
                "target": [candidate[:4] in ground_truth for candidate in candidates],
                "source": batch["source"].take(
                    [candidate.row for candidate in candidates]
                ),
                "start": [candidate.start for candidate in candidates],
            }
            yield pa.record_batch(columns)


def _best_threshold(
    probabilities: np.ndarray, targets: np.ndarray, recall_weight: float
) -> float:
    def f_score(threshold: float) -> float:
        predicted = probabilities > threshold
        weight = recall_weight**2
        return ((1 + weight) * (predicted & targets).sum() + 1) / (
            weight * targets.sum() + predicted.sum() + 1
        )

    return float(max(_THRESHOLDS, key=f_score))


def _resolve_overlaps(accepted: list[tuple[Candidate, float]]) -> list[dict]:
    coverage_mask = bytearray(max(candidate.end for candidate, _ in accepted))
    spans = []
    for span, probability in sorted(
        accepted, key=lambda x: (not x[0].certain, -x[1], x[0].start - x[0].end, x[0])
    ):
        if span.certain or coverage_mask.find(0, span.start, span.end) >= 0:
            coverage_mask[span.start : span.end] = b"\x01" * (span.end - span.start)
            spans.append(span._asdict() | {"probability": probability})
    return sorted(spans, key=itemgetter("start", "end", "kind"))


def _redact_spans(text: str, spans: list[dict]) -> str:
    text_parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            text_parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join([*text_parts, text[position:]])
