"""Many small downloaded files are coalesced into a few read tasks."""

from macroframe.parallelism import task_count
from macroframe.sources.download_folder import read_download_folder
from tests.building import count_by
from tests.scaling.measuring import executed_plan


def test_files_are_listed_in_one_call_and_reads_are_coalesced(
    spark, tmp_path, monkeypatch
):
    for area in range(40):
        (partition_dir := tmp_path / f"area_id={area}").mkdir()
        (partition_dir / "DGS2.csv").write_text("DATE,DGS2" if area else "")
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)

    files_df, _ = read_download_folder(spark, str(tmp_path))
    assert f"Coalesce {task_count(spark)}" in executed_plan(files_df)
    assert count_by(files_df, "csv_text") == {"DATE,DGS2": 39, None: 1}
