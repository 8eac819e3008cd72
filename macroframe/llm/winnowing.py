"""Task-local winnowing fingerprints (Schleimer, Wilkerson and Aiken 2003) and text overlap detection.

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Identical windows select the
same k-gram, so joining both sides on fingerprint and extending each match word by word finds every shared window.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from macroframe.llm.batches import repeat_indices, to_list_array, split_by_size
from macroframe.llm.words import Words, fold

MAX_HITS_PER_BATCH = 1 << 19

Fingerprints = tuple[np.ndarray, np.ndarray]


def winnow(words: Words, window: int, gram: int) -> Fingerprints:
    """Return the hashes and start positions of each window's minimum-hash k-gram. Ties go to the leftmost."""
    window_starts = np.flatnonzero(words.remaining() >= window)
    gram_hashes = words.grams(gram)
    is_selected = np.zeros(len(words.hashes), bool)
    if len(window_starts):
        is_selected[
            window_starts
            + sliding_window_view(gram_hashes, window - gram + 1).argmin(axis=1)[
                window_starts
            ]
        ] = True
    return gram_hashes[is_selected], np.flatnonzero(is_selected)


def fingerprints(
    texts: pa.Array, windows: Iterable[int], gram: int
) -> dict[str, object]:
    """Compute each text's ``fingerprints`` for all the given window sizes."""
    words = Words.of(fold(texts))
    return {
        "fingerprints": _group_fingerprints_by_text(
            words, [winnow(words, size, min(gram, size)) for size in windows]
        )
    }


def item_fingerprints(texts: pa.Array, window: int, gram: int) -> dict[str, object]:
    """Compute each item's ``window`` size, capped at its word count, and its ``fingerprints`` for that size."""
    words = Words.of(fold(texts))
    fingerprint_sets = _winnow_items(words, window, gram).values()
    return {
        "window": np.minimum(words.counts, window),
        "fingerprints": _group_fingerprints_by_text(words, fingerprint_sets),
    }


def _winnow_items(words: Words, window: int, gram: int) -> dict[int, Fingerprints]:
    windows = np.minimum(words.counts, window)
    fingerprints_by_size = {}
    for size in np.unique(windows[windows > 0]).tolist():
        hashes, positions = winnow(words, size, min(gram, size))
        matches_size = windows[words.owner[positions]] == size
        fingerprints_by_size[size] = hashes[matches_size], positions[matches_size]
    return fingerprints_by_size


def _group_fingerprints_by_text(
    words: Words, fingerprint_sets: Iterable[Fingerprints]
) -> pa.ListArray:
    hashes, positions = map(
        np.concatenate,
        zip((np.empty(0, np.uint64), np.empty(0, np.int64)), *fingerprint_sets),
    )
    counts_per_text = np.bincount(words.owner[positions], minlength=len(words.counts))
    return to_list_array(
        pa.array(hashes[np.argsort(positions)].view(np.int64)), counts_per_text
    )


class BenchmarkIndex:
    """Sorted fingerprint index of benchmark items. Items shorter than the window are indexed separately by length."""

    def __init__(self, items: pa.Table, window: int, gram: int):
        self._ids = items["item_id"].combine_chunks()
        self._words = Words.of(fold(items["text"].combine_chunks()))
        self._gram = gram
        self._prints = {}
        for size, (hashes, positions) in _winnow_items(
            self._words, window, gram
        ).items():
            order = np.argsort(hashes)
            self._prints[size] = hashes[order], positions[order]

    def search(self, texts: pa.Array) -> dict[str, object]:
        words = Words.of(fold(texts))
        start, end, item = _merge_spans(
            np.hstack([np.empty((3, 0), np.int64), *self._shared_spans(words)]), words
        )
        order = np.lexsort((item, end, start))
        start = start[order]
        end = end[order]
        item = item[order]
        start_in_text = words.place[start]
        spans = pa.StructArray.from_arrays(
            [start_in_text, start_in_text + end - start, self._ids.take(item)],
            ["start", "end", "item_id"],
        )
        counts_per_text = np.bincount(words.owner[start], minlength=len(texts))
        return {
            "n_words": words.counts,
            "overlaps": to_list_array(spans, counts_per_text),
        }

    def _shared_spans(self, words: Words) -> Iterator[np.ndarray]:
        for window, (item_hashes, item_pos) in self._prints.items():
            gram = min(self._gram, window)
            hashes, text_pos = winnow(words, window, gram)
            first_match = np.searchsorted(item_hashes, hashes)
            has_match = (
                item_hashes[np.minimum(first_match, len(item_hashes) - 1)] == hashes
            )
            text_pos = text_pos[has_match]
            first_match = first_match[has_match]
            match_counts = (
                np.searchsorted(item_hashes, hashes[has_match], "right") - first_match
            )
            for batch in split_by_size(match_counts, MAX_HITS_PER_BATCH):
                idx, offset = repeat_indices(match_counts[batch])
                yield self._extend(
                    words,
                    text_pos[batch][idx],
                    item_pos[first_match[batch][idx] + offset],
                    window,
                    gram,
                )

    def _extend(
        self,
        words: Words,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        window: int,
        gram: int,
    ) -> np.ndarray:
        """Extend matches across the windows containing their k-gram. Longer spans are merged from several matches."""
        items = self._words

        def count_matching_words(offsets: range, max_length: np.ndarray) -> np.ndarray:
            length = np.zeros(len(text_pos), np.int64)
            active = np.arange(len(text_pos))
            for step, offset in enumerate(offsets):
                active = active[max_length[active] > step]
                active = active[
                    words.hashes[text_pos[active] + offset]
                    == items.hashes[item_pos[active] + offset]
                ]
                length[active] += 1
            return length

        left = count_matching_words(
            range(-1, gram - window - 1, -1),
            np.minimum(words.place[text_pos], items.place[item_pos]),
        )
        right = count_matching_words(
            range(window),
            np.minimum(words.remaining(text_pos), items.remaining(item_pos)),
        )
        return _merge_spans(
            np.stack([text_pos - left, text_pos + right, items.owner[item_pos]])[
                :, left + right >= window
            ],
            words,
        )


def _merge_spans(spans: np.ndarray, words: Words) -> np.ndarray:
    """Merge overlapping spans per item. Each column of ``spans`` is ``(start, end, item)``."""
    start, end, item = spans[:, np.lexsort((spans[0], spans[2]))]
    item_offset = item * (len(words.hashes) + 1)
    max_end = np.maximum.accumulate(end + item_offset)
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = (start + item_offset)[1:] >= max_end[:-1]
    return np.stack(
        [
            start[is_new_span],
            (max_end - item_offset)[np.roll(is_new_span, -1)],
            item[is_new_span],
        ]
    )
