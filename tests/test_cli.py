"""The command line runs a query and writes its result."""

from __future__ import annotations

import os

from chartwise.__main__ import FOLDER_QUERIES, QUERIES, main
from tests.conftest import assert_same_rows


def test_cli_runs_folder_queries(spark, workdir, capsys):
    os.mkdir(os.path.join(workdir, "exports"))
    with open(os.path.join(workdir, "exports", "a.csv"), "w") as f:
        f.write("first\nsecond\n")
    assert main(["scan_export_lines", os.path.join(workdir, "exports"), "--format", "show"]) == 0
    assert "second" in capsys.readouterr().out


def test_cli_lists_queries_by_their_names():
    assert all(name == query.__name__ for name, query in (QUERIES | FOLDER_QUERIES).items())
