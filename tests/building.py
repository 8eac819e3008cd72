"""Helpers for building small input tables and collecting results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroframe.schemas import SCHEMAS
from macroframe.sources.files import Folder


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 2 January 2023."""
    return date(2023, 1, 2) + timedelta(days=offset)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 11:00 on 2 August 2023."""
    return datetime(2023, 8, 2, 11) + timedelta(seconds=seconds)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet. Rows are dicts or tuples of leading columns; omitted columns are null."""
    assert tables.keys() <= SCHEMAS.keys()
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_download_rows(
    series_id: int, cells: dict[int, object], fetched_at: datetime = timestamp_at(0)
) -> list[tuple]:
    """Build download log rows from ``{day offset: cell}``, encoding None as the missing-value marker."""
    return [
        (series_id, day(n), "." if cell is None else str(cell), fetched_at)
        for n, cell in cells.items()
    ]


def make_message_row(
    message_id: int,
    seconds: float,
    role: str,
    content: str,
    session="s",
    delay: float = 0,
) -> tuple:
    """Build a chat log row for a message logged ``delay`` seconds after it was sent."""
    payload = json.dumps({"type": role, "data": {"content": content}})
    return (
        message_id,
        session,
        timestamp_at(seconds),
        timestamp_at(seconds + delay),
        payload,
    )


def axis(index: int, length: float = 1.0) -> list[float]:
    """Return a one-hot question embedding scaled by ``length``."""
    return [length if position == index else 0.0 for position in range(32)]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted by those columns."""
    selected_columns = list(columns) or df.columns
    return [
        tuple(row)
        for row in df.select(selected_columns).orderBy(selected_columns).collect()
    ]


def count_by(df: DataFrame, column: str) -> Counter:
    return Counter(row[0] for row in df.select(column).collect())


@contextmanager
def stop_before_commit(table: str, skip: int = 0):
    """Inject a failure between writing a table's files and committing them, and assert that the block raises it."""
    original_publish = Folder.publish_text
    commits = []

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}") and json.loads(text)["folders"]:
            commits.append(name)
            if len(commits) > skip:
                raise OSError("stopped on purpose")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
