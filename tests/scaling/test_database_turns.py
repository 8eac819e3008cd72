"""Concurrent table loads serialize their commits to the database catalog."""

import time
from functools import partial
from unittest.mock import MagicMock, patch

from macroframe.parallelism import run_concurrently
from macroframe.sources.jdbc import Database, DatabaseTable, database_tables


def test_commits_do_not_overlap(spark):
    events, connection = [], MagicMock()

    def fake_execute(sql):
        events.append("start")
        time.sleep(0.2)
        events.append("end")

    connection.createStatement().executeUpdate = fake_execute
    targets = database_tables(spark, Database("unused")).values()
    with patch.object(DatabaseTable, "_connect", return_value=connection):
        run_concurrently(
            spark,
            [partial(target._commit, ["DROP TABLE staging"]) for target in targets],
        )
    assert events == ["start", "end"] * 4
