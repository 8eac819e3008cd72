"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macroframe.parallelism import run_concurrently
from macroframe.session import is_local_session
from macroframe.sources.files import Folder, row_group_options

# Names of the scratch folders created so far within the innermost ``materialize_result`` call.
_working_folders: ContextVar[list[str]] = ContextVar("working_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_session(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="macroframe-"))
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return the root of this application's scratch folders, which can be deleted once the application ends."""
    return f"{shared_folder(spark)}/macroframe/{spark.sparkContext.applicationId}"


def new_working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a scratch folder."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    _working_folders.get([]).append(name)
    return f"{application_folder(spark)}/{name}"


def job_folder(spark: SparkSession, location: str | None) -> str:
    """Return the folder for a job's tables: ``location`` if given, otherwise a new scratch folder for a trial run."""
    return str(location).rstrip("/") if location else new_working_folder(spark, "job")


def materialize(rows: DataFrame, long_rows: bool = False) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet in the shared folder and reading it back.

    The copy survives executor loss, supports column pruning and gives the optimizer accurate size statistics.
    Set ``long_rows`` if individual values may be very large.
    """
    path = new_working_folder(rows.sparkSession, "rows")
    rows.write.options(**row_group_options(long_rows)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_result(
    compute: Callable[[], DataFrame], long_rows: bool = False
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the scratch folders that ``compute`` created.

    No other DataFrame built by ``compute`` may be used afterwards. Calls may be nested, in which case the outer
    call cleans up the inner call's result. If the computation fails, nothing is deleted.
    """
    created_folders: list[str] = []
    token = _working_folders.set(created_folders)
    try:
        df = compute()
    finally:
        _working_folders.reset(token)
    result = materialize(df, long_rows)
    scratch_root = Folder(df.sparkSession, application_folder(df.sparkSession))
    for name in created_folders:
        scratch_root.remove(name)
    return result


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder in Spark's internal row format.

    Use this for rows with large arrays that are read back in full, which Parquet would encode element by element.
    """
    sc = rows.sparkSession.sparkContext
    folder = shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
