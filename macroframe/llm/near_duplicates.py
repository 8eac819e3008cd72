"""Cluster near-duplicate texts using BagMinHash LSH banding and exact multiset overlap.

Identical texts collapse into one *node*. Nodes whose signatures match on a full band share a *bucket*, and
``bucket_search`` verifies these candidates. Only candidate texts are shuffled; all other steps use signatures and ids.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from macroframe.llm.bagminhash import compute_signatures
from macroframe.llm.batches import apply_kernel
from macroframe.llm.bucket_search import BUCKET_KEY, BucketSearch, MatchConfig
from macroframe.llm.expressions import content_hash, temp_column_name, sanitize_text
from macroframe.llm.joins import prepare_corpus_join
from macroframe.parallelism import never_broadcast, skew_join
from macroframe.sources.scratch import materialize


def near_duplicate_classes(
    docs: DataFrame,
    text: str = "text",
    row_id: str = "doc_id",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each input row's id and ``class_id``, the minimum id in its connected component of near-duplicates.

    Two texts are near-duplicates if the weighted Jaccard similarity of their shingle counts is at or above the
    threshold. ASCII case and punctuation are ignored. Text with no words matches only its exact duplicates, and null
    text is treated as empty. Rows are clustered by text, so ids may be duplicated or null; ``class_id`` is null if
    every id in the class is null. Other columns are not read, and empty input produces an empty DataFrame.
    """
    signatures_df, classes_df = _cluster_documents(docs, text, row_id, matching)
    clustered_df = skew_join(
        signatures_df.select("id", "address"), classes_df, "address", "left"
    )
    return clustered_df.select(
        col("id").alias(row_id), coalesce("class_id", "id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    row_id: str = "doc_id",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Keep one row with the minimum id from each of the ``near_duplicate_classes``, preserving all columns."""
    _, classes_df = _cluster_documents(docs, text, row_id, matching)
    hash_col, class_col, is_leader_col = (temp_column_name() for _ in range(3))
    classes_df = prepare_corpus_join(
        classes_df.select("address", "class_id", "leads").toDF(
            hash_col, class_col, is_leader_col
        )
    )
    hashed_df = docs.withColumn(hash_col, content_hash(sanitize_text(text)))
    singletons_df = hashed_df.join(classes_df, hash_col, "left_anti")
    leaders_df = hashed_df.join(classes_df.filter(is_leader_col), hash_col).filter(
        col(row_id).eqNullSafe(col(class_col))
    )
    # Deduplicate on a derived key rather than the join key, so Spark can still split skewed join partitions
    # when a text has many duplicates.
    deduplicated_df = leaders_df.withColumn(hash_col, F.hex(hash_col)).dropDuplicates(
        [hash_col]
    )
    return singletons_df.drop(hash_col).unionByName(
        deduplicated_df.drop(hash_col, class_col, is_leader_col)
    )


def _cluster_documents(
    docs: DataFrame, text: str, row_id: str, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row signatures and per-text class assignments.

    The first DataFrame maps each row's ``id`` to its content hash, ``address``. The second has
    ``(address, class_id, leads)`` for the texts in classes with more than one row.
    """

    def compute_batch_signatures(texts: pa.Array) -> dict[str, object]:
        bags = matching.bags(texts)
        signature_bytes = [
            signature.tobytes()
            for signature in compute_signatures(bags, matching.slots)
        ]
        return {"size": [bag.size for bag in bags], "signature": signature_bytes}

    input_df = docs.select(col(row_id).alias("id"), sanitize_text(text).alias("text"))
    input_df = input_df.withColumn("address", content_hash(col("text")))
    signatures_df = materialize(
        apply_kernel(
            input_df,
            col("text"),
            compute_batch_signatures,
            "size bigint, signature binary",
        ).drop("text")
    )
    distinct_df = signatures_df.groupBy("address", "size", "signature").agg(
        F.min("id").alias("id"), count("*").alias("rows")
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )

    members_df = materialize(_bucket_members(nodes_df, matching))
    candidates_df = materialize(
        nodes_df.join(members_df.select("node"), "node", "left_semi")
    )
    texts_df = materialize(_fetch_node_texts(candidates_df, input_df), long_rows=True)
    search = BucketSearch(
        candidates_df.select("node", "size", "signature"), texts_df, matching
    )
    return signatures_df, _assign_class_ids(
        nodes_df, materialize(search.classes(members_df))
    )


def _bucket_members(nodes_df: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return ``(band, bucket, node, leader)`` for buckets with at least two nodes; the minimum node is the leader."""
    width = 2 * matching.band_slots
    keys = array(
        [
            xxhash64(substring("signature", 1 + band * width, width))
            for band in range(matching.bands)
        ]
    )
    bands_df = nodes_df.filter("size > 0").select(
        "node", posexplode(keys).alias(*BUCKET_KEY)
    )
    buckets_df = bands_df.groupBy(BUCKET_KEY).agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    return skew_join(
        never_broadcast(bands_df),
        buckets_df.filter("members > 1").drop("members"),
        BUCKET_KEY,
    )


def _fetch_node_texts(nodes_df: DataFrame, input_df: DataFrame) -> DataFrame:
    """Return one ``(node, text)`` row per node.

    Joining on the id as well as the content hash spreads duplicate texts across partitions and selects a single copy.
    """
    lookup_df = prepare_corpus_join(
        nodes_df.select("node", xxhash64("id").alias("carrier"), "address")
    )
    matched_df = input_df.withColumn("carrier", xxhash64("id")).join(
        lookup_df, ["carrier", "address"]
    )
    return matched_df.select("node", "text").dropDuplicates(["node"])


def _assign_class_ids(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    node_roots_df = components_df.unionByName(
        components_df.select(col("root").alias("node"), "root").distinct()
    )
    joined_df = nodes_df.select("node", "address", "id", "rows").join(
        node_roots_df, "node", "left"
    )
    duplicates_df = joined_df.filter("root IS NOT NULL OR rows > 1").withColumn(
        "root", coalesce("root", "node")
    )
    leaders_df = duplicates_df.groupBy("root").agg(
        F.min(struct(isnull("id"), "id", "address")).alias("first")
    )
    is_leader = col("address") == col("first.address")
    return skew_join(duplicates_df, leaders_df, "root").select(
        "address", col("first.id").alias("class_id"), is_leader.alias("leads")
    )
