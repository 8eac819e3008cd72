"""Read a directory as a file stream and replay stored tables into it."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, lpad, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from macroframe.functions.dates import timestamp_ntz_literal
from macroframe.parallelism import task_count
from macroframe.schemas import OBSERVATION_KEY, SCHEMAS
from macroframe.session import create_isolated_session
from macroframe.sources.files import Folder
from macroframe.sources.tables import read_table

DEFAULT_BATCH_COUNT = 3
MIN_ROWS_PER_FILE = 10_000

# The arrival time column and deduplication key of each streamed table.
FEEDS = {
    "series_files": ("fetched_at", ["file_id"]),
    "series_observations": ("fetched_at", [*OBSERVATION_KEY, "fetched_at"]),
    "chat_messages": ("logged_at", ["message_id"]),
    "user_questions": ("asked_at", ["question_id"]),
}

# State is never evicted and would outgrow the heap, so store it in RocksDB and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keep Arrow batches small: a key's full state is sent to Python with its new rows and copied there several times.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_inbox(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as a stream, using the table's declared schema."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        path, recursiveFileLookup=True
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``process_batch(batch_df, batch_id)`` with each batch's updated rows.

    Also applies any ``STATE_SETTINGS`` that are not already set on the session.
    """
    conf = stream_df.sparkSession.conf
    for name, value in STATE_SETTINGS.items():
        conf.set(name, conf.get(name, value))
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    location: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Replay the table's rows that are not yet in the inbox under ``location``, in batches ordered by arrival time.

    The stream processes each batch before the next is delivered, so a later call resumes an interrupted replay. It also
    picks up any rows added to the table and any files added to the inbox in the meantime.
    """
    folder = Folder(spark, f"{location}/replay/{table}")
    staging_dir = uuid.uuid4().hex
    folder.make("inbox")
    arrival_col, key_cols = FEEDS[table]
    pending_df = read_table(spark, data_dir, table)
    if folder.names("", "inbox"):
        inbox_df = spark.read.schema(SCHEMAS[table]).parquet(
            folder / "inbox", recursiveFileLookup=True
        )
        pending_df = pending_df.join(inbox_df, key_cols, "left_anti")

    # The number of state partitions is fixed when a stream first starts, and each adds overhead to every batch.
    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": str(task_count(spark))}
    )
    query = build_writer(read_inbox(session, folder / "inbox", table)).start()
    try:
        _write_batches(pending_df, arrival_col, num_batches, folder / staging_dir)
        query.processAllAvailable()
        for name in folder.names("batch=", staging_dir):
            folder.rename(
                f"{staging_dir}/{name}",
                f"inbox/{staging_dir}-{name.removeprefix('batch=')}",
            )
            # Wait twice: the first call may return based on a file listing that began before the batch was moved in.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
        folder.remove(staging_dir)


def _write_batches(
    df: DataFrame, arrival_col: str, num_batches: int, path: str
) -> None:
    """Write rows partitioned by arrival time quantile, into directories whose names sort chronologically.

    Each directory gets enough files for all tasks to read it in parallel.
    """
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    row_count, upper_bounds = df.select(
        count("*"), percentile_approx(arrival_col, quantiles, 100)
    ).first()
    batch_index = sum(
        (
            (col(arrival_col) > timestamp_ntz_literal(bound)).cast("int")
            for bound in upper_bounds or []
        ),
        lit(0),
    )
    rows_per_file = max(
        MIN_ROWS_PER_FILE, row_count // (num_batches * task_count(df.sparkSession))
    )
    writer = df.withColumn("batch", lpad(batch_index.cast("string"), 6, "0")).write
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path, partitionBy="batch")
