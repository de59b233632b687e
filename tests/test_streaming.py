"""Tests that streaming jobs match batch results with out-of-order input and after restarts or crashes."""

import datetime
import gc
import itertools
import os
import random
import time

import pandas as pd
import pytest

from starloom import cli
from starloom.sources.tables import REVIEW_CHANGE
from starloom.streaming.launch import STREAMS
from tests.dumps import read_table, write_table

HOUR = datetime.timedelta(hours=1)


@pytest.fixture
def changes(awkward) -> list[dict]:
    return list(
        {row["change_id"]: row for row in read_table(awkward, REVIEW_CHANGE)}.values()
    )


def backdate_one_month(path):
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


@pytest.mark.parametrize("name", STREAMS)
def test_cli_starts_stream_with_empty_source_directory(awkward, tmp_path, name, capsys):
    (tmp_path / "drop").mkdir()
    cli.main(
        [
            "stream",
            name,
            "--watch",
            str(tmp_path / "drop"),
            "--state",
            str(tmp_path / "job"),
            "--dump",
            awkward,
        ]
    )
    assert capsys.readouterr().out.startswith("+-")
