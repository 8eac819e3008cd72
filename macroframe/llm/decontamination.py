"""Detect benchmark passages in training texts by joining on winnowed fingerprints.

If the benchmark's measured size is small, it is broadcast and the corpus is never shuffled. A larger benchmark is
partitioned into blocks. A shuffle join on fingerprints then finds each block's candidate texts, and only those
texts are shuffled.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from macroframe.llm.batches import (
    ROW_OVERHEAD_BYTES,
    BroadcastObject,
    apply_kernel,
    iter_batch_slices,
)
from macroframe.llm.expressions import content_hash, temp_column_name, sanitize_text
from macroframe.llm.joins import prepare_corpus_join
from macroframe.llm.winnowing import BenchmarkIndex, fingerprints, item_fingerprints
from macroframe.llm.words import Words, fold
from macroframe.operators.keys import bloom_filter_rows
from macroframe.operators.tiles import TileSide, search_tiles
from macroframe.parallelism import never_broadcast
from macroframe.sources.scratch import materialize, materialize_result


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = 10,
    gram: int = 6,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find every run of ``window`` words that a text shares with a benchmark item ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters; ASCII case is ignored. An item shorter than
    ``window`` must match in full, and an item that is null or has no words never matches. Items with the same id,
    including null, count as one. Adds ``n_words``, ``overlaps`` (``start`` and exclusive ``end`` as zero-based word
    offsets, and ``item_id``), ``n_hit`` (the number of words covered), ``item_ids`` and ``contaminated``. Null
    texts, duplicate rows and other columns follow the package conventions.

    The corpus is scanned once if the benchmark fits in ``block_bytes``, and otherwise three times regardless of
    benchmark size. ``block_bytes`` does not affect the result.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    n_blocks = math.ceil((items.agg(F.sum(_row_bytes())).first()[0] or 0) / block_bytes)
    if n_blocks <= 1:
        index = BroadcastObject(
            docs.sparkSession, BenchmarkIndex(items.toArrow(), window, gram)
        )
        output_schema = f"n_words bigint, overlaps array<struct<{_span_fields(items)}>>"
        with_overlaps = apply_kernel(
            docs,
            sanitize_text(text),
            lambda texts: index.value.search(texts),
            output_schema,
        )
    else:
        texts = docs.select(sanitize_text(text).alias("text"))
        items = items.withColumn("block", pmod(xxhash64("item_id", "text"), n_blocks))
        spans = materialize_result(
            partial(_shared_spans, texts, items, window, gram, block_bytes)
        )
        with_overlaps = _attach_spans(docs, sanitize_text(text), spans)
    overlaps = sort_array("overlaps")
    return with_overlaps.withColumns(
        {
            "overlaps": overlaps,
            "n_hit": _count_covered_positions(overlaps),
            "item_ids": sort_array(array_distinct("overlaps.item_id")),
            "contaminated": F.size("overlaps") > 0,
        }
    )


def _row_bytes() -> Column:
    return octet_length("text") + ROW_OVERHEAD_BYTES


def _span_fields(items: DataFrame) -> str:
    return f"start bigint, end bigint, item_id {items.schema['item_id'].dataType.simpleString()}"


def _shared_spans(
    texts: DataFrame, items: DataFrame, window: int, gram: int, block_bytes: int
) -> DataFrame:
    """Return overlap spans as ``(address, start, end, item_id)``, where ``address`` is the text's content hash.

    Each task extends the fingerprint matches between one benchmark block and a bounded chunk of texts.
    """

    def extend_matches(chunk: pa.Table, block: pa.Table) -> pa.Table:
        index = BenchmarkIndex(block, window, gram)
        chunk_texts = chunk["text"].combine_chunks()
        overlaps = pa.concat_arrays(
            [
                index.search(chunk_texts[part])["overlaps"]
                for part in iter_batch_slices(chunk_texts)
            ]
        )
        spans = pa.Table.from_struct_array(overlaps.flatten())
        return spans.add_column(
            0, "address", chunk["address"].take(overlaps.value_parent_indices())
        )

    items = materialize(
        items.withColumn("item", xxhash64("text", "item_id")), long_rows=True
    )
    candidates = materialize(
        _find_candidate_texts(texts, items, window, gram), long_rows=True
    )
    # Hash partitioning leaves some blocks above the mean size; allow twice the mean to avoid splitting them again.
    text_side, item_side = (
        TileSide(*side, 2 * block_bytes, _row_bytes())
        for side in ((candidates, "address"), (items, "item"))
    )
    return search_tiles(
        text_side,
        item_side,
        ["block"],
        extend_matches,
        f"address binary, {_span_fields(items)}",
    )


def _find_candidate_texts(
    texts: DataFrame, items: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return one ``(block, address, text)`` row for each distinct text and block that share a fingerprint.

    Fingerprints are keyed by block rather than by item, so one common to many texts and items does not cause a
    join explosion.
    """
    text = col("text")
    fingerprint = explode("fingerprints").alias("fingerprint")
    fingerprints_schema = "fingerprints array<bigint>"
    block_fingerprints = apply_kernel(
        items,
        text,
        partial(item_fingerprints, window=window, gram=gram),
        f"window bigint, {fingerprints_schema}",
    )
    block_fingerprints = materialize(
        block_fingerprints.select("block", "window", fingerprint).distinct()
    )
    windows = [
        size for (size,) in block_fingerprints.select("window").distinct().collect()
    ]

    texts = texts.withColumn("text_hash", xxhash64("text"))
    text_fingerprints = apply_kernel(
        texts,
        text,
        partial(fingerprints, windows=windows, gram=gram),
        fingerprints_schema,
    ).select("text_hash", fingerprint)
    matches = never_broadcast(
        bloom_filter_rows(text_fingerprints, block_fingerprints, "fingerprint")
    ).join(block_fingerprints, "fingerprint")
    text_block_pairs = materialize(matches.select("text_hash", "block").distinct())
    candidates = (
        bloom_filter_rows(texts, text_block_pairs, "text_hash")
        .distinct()
        .join(text_block_pairs, "text_hash")
    )
    return candidates.select("block", content_hash(text).alias("address"), "text")


def _attach_spans(docs: DataFrame, text: Column, spans: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``overlaps``, joining the spans to each row by content hash."""
    hash_col = temp_column_name()
    spans_col = temp_column_name()
    spans_by_text = spans.groupBy(col("address").alias(hash_col)).agg(
        collect_list(struct("start", "end", "item_id")).alias(spans_col)
    )
    joined = docs.withColumn(hash_col, content_hash(text)).join(
        prepare_corpus_join(spans_by_text), hash_col, "left"
    )
    with_counts = apply_kernel(
        joined,
        text,
        lambda texts: {"n_words": Words.of(fold(texts)).counts},
        "n_words bigint",
    )
    return with_counts.withColumn("overlaps", coalesce(spans_col, array())).drop(
        hash_col, spans_col
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["count"] + newly_covered).alias("count"), max_end.alias("reach")
        )

    zero = lit(0).cast("bigint")
    return aggregate(spans, struct(zero.alias("count"), zero.alias("reach")), add_span)[
        "count"
    ]
