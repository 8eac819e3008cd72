from datetime import date

import pytest

from macroframe.cli import build_parser, main
from macroframe.defaults import run_date
from macroframe.offline_models import digest_model
from macroframe.schemas import INDICATORS
from tests.building import day, rows


def test_options_are_parsed_into_typed_parameters():
    parse = build_parser().parse_args
    assert parse(["point_in_time_values", "d", "--cutoffs", "2023-01-01"]).cutoffs == [
        date(2023, 1, 1)
    ]
    assert (
        parse(["write_staging_csv", "d", "--table", "economic_indicators"]).table
        is INDICATORS
    )
    assert (
        parse(
            [
                "complete_prompts",
                "d",
                "--model",
                "macroframe.offline_models:digest_model",
            ]
        ).model
        is digest_model
    )
    assert parse(["six_month_change", "d", "--overflow"]).overflow is True
    assert parse(["load_groups", "d"]).today == run_date()
    assert "months" not in parse(["six_month_change", "d"])
    with pytest.raises(SystemExit):
        parse(["write_staging_csv", "d", "--table", "weather"])


def test_result_is_written_to_parquet_or_printed(spark, tables, location, capsys):
    data_dir = tables(economic_indicators=[(1, day(0), 3.25)])
    main(["peak_unemployment", data_dir, "--today", "2024-05-01", "--output", location])
    assert rows(spark.read.parquet(location)) == [(1, 3.25)]

    main(["query_capped", data_dir, "--sql", "SELECT unrate FROM economic_indicators"])
    assert "3.25" in capsys.readouterr().out
