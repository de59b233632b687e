"""Tests for archive listing, extraction and resuming. All archives, including corrupt and malicious ones, are synthetic."""

import gzip
import hashlib
import os
import re
from pathlib import Path

import pytest
from starloom.quality.deliveries import archive_inventory
from starloom.task_files import TaskFileSystem
from tests.comparing import assert_rows
from tests.dumps import FOLDER, LINK, archive

LONG_NAME = "deep/" * 70 + "é *[1].json"
VALID_ARCHIVE = archive(("d/review.json", "x" * 3000), ("d/tip.json", "y"))
UNCOMPRESSED_TAR = gzip.decompress(VALID_ARCHIVE)
CORRUPT_ARCHIVES = {
    "empty": b"",
    "text": b"try again later",
    "not zipped": UNCOMPRESSED_TAR,
    "zipped text": gzip.compress(b"no tar"),
    "cut in the middle": VALID_ARCHIVE[: len(VALID_ARCHIVE) // 2],
    "cut in the checksum": VALID_ARCHIVE[:-3],
    "wrong checksum": VALID_ARCHIVE[:-8] + bytes(8),
    "tar cut in an entry": gzip.compress(UNCOMPRESSED_TAR[:2000]),
    "tar cut between entries": gzip.compress(UNCOMPRESSED_TAR[:3584]),
    "tar cut in a header": gzip.compress(UNCOMPRESSED_TAR[:3700]),
}


@pytest.fixture
def drop(tmp_path) -> Path:
    (tmp_path / "drop 100%").mkdir()
    return tmp_path / "drop 100%"


def test_inventory_flags_all_corrupt_archives(spark, dump_of):
    contents = [*CORRUPT_ARCHIVES.values(), VALID_ARCHIVE]
    rows = [
        {"archive_id": archive_id, "path": "same.tar.gz", "content": data}
        for archive_id, data in enumerate(contents)
    ]
    assert_rows(
        archive_inventory(spark, dump_of(dump_archives=rows)),
        [
            (archive_id, 0, None, None, "damaged")
            for archive_id in range(len(CORRUPT_ARCHIVES))
        ]
        + [
            (len(CORRUPT_ARCHIVES), 1, "d/review.json", 3000, "ok"),
            (len(CORRUPT_ARCHIVES), 2, "d/tip.json", 1, "ok"),
        ],
    )


def test_inventory_assigns_first_matching_status_to_each_entry(spark, dump_of):
    entries = [
        ("d/", FOLDER, "not_file"),
        ("../link", LINK, "not_file"),
        ("/root.json", "a", "unsafe"),
        ("d/../up.json", "a", "unsafe"),
        ("d", "a", "ok"),
        ("d/..dots", "", "ok"),
        (LONG_NAME, "a", "ok"),
        (LONG_NAME, "ab", "repeat"),
        ("early.json", "a", "repeat"),
    ]
    rows = [
        {
            "archive_id": 10,
            "path": "a",
            "content": archive(*[entry[:2] for entry in entries]),
        },
        {"archive_id": 9, "path": "b", "content": archive(("early.json", "abc"))},
        {"archive_id": 8, "path": "c", "content": archive()},
    ]
    expected = [
        (
            10,
            position,
            name.rstrip("/"),
            len(content) if isinstance(content, str) else 0,
            status,
        )
        for position, (name, content, status) in enumerate(entries, start=1)
    ]
    assert_rows(
        archive_inventory(spark, dump_of(dump_archives=rows)),
        [*expected, (9, 1, "early.json", 3, "ok")],
    )


def test_object_store_paths_resolve_with_configured_options():
    # The endpoint and credentials are fake; no network requests are made.
    task_fs = TaskFileSystem(
        {
            "endpoint_override": "store.invalid",
            "region": "north",
            "access_key": "a",
            "secret_key": "b",
        }
    )
    filesystem, path = task_fs.resolve("s3a://dumps/2017/1-a b.tar.gz")
    assert (filesystem.type_name, filesystem.region, path) == (
        "s3",
        "north",
        "dumps/2017/1-a b.tar.gz",
    )
