"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from staymart import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_options_are_parsed_to_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["monthly_upsert", "data", "--cutoff", "2023-05-01"]).cutoff == date(
        2023, 5, 1
    )
    assert parse(["top_destinations", "data", "--count", "1"]).count == 1
    assert (
        parse(["load_warehouse", "data", "--merge-spellings"]).merge_spellings is True
    )
    assert parse(["workbook_cells", "data", "--sheets", '["a", "b"]']).sheets == [
        "a",
        "b",
    ]


def test_missing_required_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["ingest_new_files", "data"])
    assert "--output-dir" in capsys.readouterr().err


def test_result_is_printed_or_saved(awkward_dir, tmp_path, capsys):
    arguments = ["occupancy_by_country", awkward_dir, "--country", "nowhere"]
    cli.main(arguments)
    assert "ALL COUNTRIES" in capsys.readouterr().out
    cli.main([*arguments, "--save", str(tmp_path / "report"), "--format", "json"])
    saved = json.loads(
        "".join(file.read_text() for file in tmp_path.glob("report/*.json"))
    )
    assert saved == {
        "country_name": "ALL COUNTRIES",
        "month": "ALL MONTHS",
        "avg_occupancy": None,
    }


def test_missing_table_exits_with_one_line_error(tmp_path):
    with pytest.raises(
        SystemExit, match="staymart: input table tourism_data is missing"
    ):
        cli.main(["tourism_rollup", str(tmp_path)])
