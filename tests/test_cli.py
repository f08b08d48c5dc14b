"""Tests that the CLI exposes every job and forwards its options."""

from __future__ import annotations

import json

import pytest

from carryover.cli import build_parser, main
from carryover.jobs import JOBS
from tests.support import to_multiset, write_tables


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)], ids=" ".join)
def test_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*arguments, "--help"])
    assert "usage: carryover" in capsys.readouterr().out


def test_options_become_keyword_arguments():
    command = "load_balances --data-dir in --shards 3 1 --prepared"
    parsed = build_parser().parse_args(command.split())
    assert (
        vars(parsed).items()
        >= {"data_dir": "in", "shards": [3, 1], "prepared": True}.items()
    )
    assert "rules" not in parsed


def test_job_runs_with_custom_rules_file(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", balance_headers=[(1, 9, 0), (1, 765, 0)])
    rules_path = tmp_path / "rules.json"
    output_path = str(tmp_path / "result")
    rules_path.write_text(
        json.dumps({"retired_resource": 9, "surviving_resource": 8, "shards": [1]})
    )
    main(
        [
            "fold_headers",
            "--data-dir",
            data_dir,
            "--rules",
            str(rules_path),
            "--output",
            output_path,
        ]
    )
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        [(1, 8, 0), (1, 765, 0)]
    )
