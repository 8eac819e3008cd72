import pytest

from macroframe.sources.files import Folder
from macroframe.sources.scratch import (
    application_folder,
    materialize,
    materialize_all,
    materialize_result,
)
from tests.building import rows


def list_scratch_folders(spark):
    return set(Folder(spark, application_folder(spark)).names(""))


def test_materialize_result_deletes_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(3))
    initial_folders = list_scratch_folders(spark)

    def compute():
        nested_df = materialize_result(
            lambda: materialize(existing_df.filter("id > 0"))
        )
        first_df, second_df = materialize_all(
            nested_df.filter("id = 1"), nested_df.filter("id = 2")
        )
        assert len(list_scratch_folders(spark) - initial_folders) == 3
        return first_df.union(second_df)

    assert rows(materialize_result(compute)) == [(1,), (2,)]
    assert len(list_scratch_folders(spark) ^ initial_folders) == 1
    assert rows(existing_df) == [(0,), (1,), (2,)]


def test_failed_computation_triggers_no_immediate_or_deferred_cleanup(spark):
    materialized_dfs = []

    def materialize_then_fail():
        materialized_dfs.append(materialize(spark.range(1)))
        raise TimeoutError

    with pytest.raises(TimeoutError):
        materialize_result(materialize_then_fail)
    materialized_dfs.append(materialize(spark.range(1)))
    materialize_result(lambda: spark.range(1))
    assert [rows(df) for df in materialized_dfs] == [[(0,)], [(0,)]]
