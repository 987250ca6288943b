import os

import pytest

from starforge import cli
from tests.conftest import data_dir


def test_cli_runs_a_query_and_writes(spark, tmp_dir, capsys):
    root = os.path.join(data_dir(), "sf0.001")
    cli.main(["top_ports", "--root", root, "--write", f"{tmp_dir}/top", "--show", "3"])
    assert spark.read.parquet(f"{tmp_dir}/top").count() == 3
    assert "port_code" in capsys.readouterr().out


def test_cli_rejects_unknown_names():
    with pytest.raises(SystemExit):
        cli.find("no_such_query")
    with pytest.raises(SystemExit):
        cli.find("decode")


def test_cli_passes_parameters(spark, tmp_dir):
    root = os.path.join(data_dir(), "sf0.001")
    cli.main(["top_ports", "--root", root, "--param", "k=5", "--param", "year=2015", "--write", f"{tmp_dir}/t"])
    assert spark.read.parquet(f"{tmp_dir}/t").count() == 5
    assert cli.parse_params(cli.find("top_ports"), ["k=4"]) == {"k": 4}
    with pytest.raises(SystemExit):
        cli.parse_params(cli.find("top_ports"), ["nope=1"])
