"""Builders for small test dumps and archives. All names, texts and corrupt data in them are synthetic."""

from __future__ import annotations

import datetime
import io
import json
import random
import tarfile
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.tables import (
    ARCHIVE,
    DATASET,
    NEXT_BUSINESS,
    REVIEW_CHANGE,
    STAGED_LINE,
    VERDICT,
    TableSpec,
)

FOLDER = tarfile.DIRTYPE
LINK = tarfile.SYMTYPE
NEW_YEAR = datetime.datetime(2017, 1, 1)


def write_table(path: Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Write rows as Parquet. Missing columns are null, except `line_no`, which defaults to the row number."""
    numbered_rows = [
        {"line_no": line_no} | row for line_no, row in enumerate(rows, start=1)
    ]
    pq.write_table(
        pa.Table.from_pylist(
            numbered_rows, to_arrow_schema(StructType.fromDDL(spec.dump_columns))
        ),
        path,
    )


def write_dump(folder: Path, **tables: Iterable[dict]) -> str:
    for spec in (*DATASET, NEXT_BUSINESS, REVIEW_CHANGE, ARCHIVE, STAGED_LINE, VERDICT):
        write_table(
            folder / f"{spec.dump_name}.parquet", spec, tables.pop(spec.dump_name, [])
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def read_table(folder: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{folder}/{spec.dump_name}.parquet").to_pylist()


def read_latest_rows(folder: str, spec: TableSpec) -> list[dict]:
    """Return the latest row by `line_no` for each non-null key."""
    rows = sorted(read_table(folder, spec), key=lambda row: row["line_no"])
    return [
        row
        for key, row in {tuple(row[k] for k in spec.key): row for row in rows}.items()
        if None not in key
    ]


def parse_row_date(row: dict) -> datetime.date | None:
    """Parse a row's date, returning None unless it is a valid date in exactly yyyy-MM-dd format."""
    try:
        parsed = datetime.date.fromisoformat(row["date"] or "")
    except ValueError:
        return None
    return parsed if parsed.isoformat() == row["date"] else None


def json_lines(*records: dict | str) -> str:
    """Serialize records as JSON Lines, passing strings through unchanged."""
    return "".join(
        (record if isinstance(record, str) else json.dumps(record)) + "\n"
        for record in records
    )


def archive(*entries: tuple[str, str | bytes], mode: str = "w:gz") -> bytes:
    """Build a tar archive from (path, content) entries, where the content may also be FOLDER or LINK."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode=mode, format=tarfile.GNU_FORMAT) as tar:
        for name, content in entries:
            header = tarfile.TarInfo(name)
            if content is FOLDER or content is LINK:
                header.type, header.linkname, content = content, "elsewhere", b""
            data = content.encode() if isinstance(content, str) else content
            header.size = len(data)
            tar.addfile(header, io.BytesIO(data))
    return buffer.getvalue()


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate dump tables with many nulls, duplicates, ties, malformed values and hot keys."""
    rng = random.Random(seed)
    business_ids = [f"b{i}" for i in range(70)] + [
        "",
        "B1",
        "b1 ",
        "é",
        "\uff5e",
        "\U0001f35c",
        None,
    ]
    user_ids = [f"u{i}" for i in range(40)] + ["", "U1", "\uff5e", "\U0001f35c", None]
    review_ids = [f"r{i}" for i in range(2500)] + [""] * 20 + [None] * 20
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in (2015, 2016)
        for month in (1, 2, 12)
        for day in (1, 2, 31)
    ]
    dates += [
        "2016-02-29",
        "2015-02-29",
        "2016-1-2",
        " 2016-01-02",
        "2016-01-02\n",
        "2016-01-02T10",
        "2016",
        "",
        None,
    ]
    vocabulary = [
        "rude",
        "Staff",
        "LOVELY",
        "coffee",
        "overpriced",
        "brakes",
        "café",
        "cafe\u0301",
        "don't",
        "4x4",
    ]
    vocabulary += ["店の", "Отлично", "\U0001f642", "\n"]

    def pick(*values):
        return rng.choice(values)

    def pick_skewed(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def pick_list(values: list, max_size: int):
        return pick(
            None, *[rng.choices([*values, None], k=rng.randint(0, max_size))] * 9
        )

    def make_text():
        return pick(
            None,
            "",
            " ",
            *[" ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))] * 9,
        )

    def make_business() -> dict:
        latitude, longitude = pick(
            (10.0, 20.0), (10.0, 20.0), (-33.0, 179.9995), (89.998, 0.0)
        )
        jittered = (
            latitude + rng.uniform(-0.002, 0.002),
            (longitude + rng.uniform(-0.002, 0.002) + 180) % 360 - 180,
        )
        coords = pick(
            *[jittered] * 16,
            (10.0, 20.0),
            (10.0, 20.0),
            (0.0, 0.0),
            (91.0, 0.0),
            (None, 1.0),
            (float("nan"), 1.0),
        )
        periods = [
            "Monday 9:0-17:30",
            "Sunday 22:15-2:0",
            "Friday 0:0-0:0",
            "Tuesday 07:30-07:30",
            "Monday 9:60-10:0",
        ]
        return {
            "business_id": rng.choice(business_ids),
            "name": pick(
                "Jo's Café", "JOS CAFÉ", "Jos Cafe", "Mill 2", "mill-2", "!!", "", None
            ),
            "city": pick(
                *["Ash"] * 6,
                "ash",
                " Ash",
                "St. Élm",
                "st  e\u0301lm",
                "Oak",
                "..",
                "",
                None,
            ),
            "state": pick("ZA", "ZB", "", None),
            "latitude": coords[0],
            "longitude": coords[1],
            "stars": pick(2.5, 3.0, 3.5, float("nan"), None),
            "review_count": pick(0, 7, -1, None),
            "is_open": pick(0, 1, 1, 2, None),
            "attributes": pick_list(
                ["A: 1", " A :1 ", "A:\t1", "A", "A:", ":x", "B: {'c': 1}", ""], 4
            ),
            "categories": pick_list(["Bars", "bars", "Cafés", ""], 4),
            "hours": pick_list(
                [
                    *periods,
                    "monday 9:0-10:0",
                    "Sunday closed",
                    "Monday 24:0-1:0",
                    "Monday 1:0-2:0\n",
                ],
                4,
            ),
        }

    def make_post() -> dict:
        return {
            "user_id": pick_skewed([*user_ids, "stranger"]),
            "business_id": pick_skewed([*business_ids, "nowhere"]),
            "date": rng.choice(dates),
            "text": make_text(),
        }

    def make_review() -> dict:
        stars = pick(*[1, 2, 3, 4, 5] * 3, -1, 0, 6, None)
        return make_post() | {
            "review_id": pick_skewed(review_ids),
            "stars": stars,
            "useful": pick(0, 1, 1, 2, -1, None),
        }

    def make_user() -> dict:
        return {
            "user_id": rng.choice(user_ids),
            "name": pick("Ann", "Bo", " Bo ", "", None),
            "member_since": rng.choice(dates),
            "friends": pick_list([*user_ids, *["u0"] * 20, "None", "stranger"], 8),
            "elite": pick(
                *[["None"]] * 9,
                ["2014"],
                ["14", "20145", "2014\n", "２０１４", None],
                [],
                None,
            ),
        }

    def make_checkin() -> dict:
        weekdays = ("Mon", "Tue", "Wed", "Fri", "Sun")
        entries = [
            f"{day}-{hour}:{hour + 1}"
            for day in weekdays
            for hour in (0, 1, 2, 7, 17, 22)
        ]
        entries += ["Mon-09:3", "Sat-3:0", "Sat-4:999999999"]
        entries += ["Sat-5:1234567890", "Mon-24:1", "mon-1:1", "Fri-9", "Mon-1:1\n"]
        return {
            "business_id": pick_skewed(business_ids),
            "time": pick_list(entries, 12),
        }

    def make_change(change_id: int) -> dict:
        event_ts = NEW_YEAR + datetime.timedelta(
            minutes=10 * rng.randint(0, 400), microseconds=pick(0, 0, 0, 1)
        )
        delay = datetime.timedelta(
            hours=pick(0, 0, 1, 24, 100, -2), microseconds=pick(0, 1)
        )
        return make_review() | {
            "change_id": change_id,
            "op": pick(*["create"] * 4, "edit", "edit", "delete", "DELETE", ""),
            "review_id": pick_skewed(review_ids[:200] + [None] * 9),
            "stars": pick(1, 1, 2, 2, 3, 5, -1, None),
            "event_ts": pick(*[event_ts] * 12, None),
            "received_ts": event_ts + delay,
        }

    def make_staged_line() -> dict:
        file_name, factory = pick(
            *[(f"{name}.json", fn) for name, fn in factories.items()] * 4,
            ("Tip.json", make_post),
        )
        record = {
            name: value
            for name, value in factory().items()
            if value == value and rng.random() < 0.95
        }
        record |= pick(
            *[{}] * 12,
            {"useful": "n/a"},
            {"stars": "5"},
            {"stars": 3.5},
            {"odd name.1": 1},
        )
        line = json.dumps(record, ensure_ascii=pick(True, False))
        return {
            "file_name": file_name,
            "line": pick(
                *[line] * 40, line[:-4], f"{line} x", f"[{line}]", "7", "", " \t"
            ),
        }

    def make_archive_row(index: int, staged_rows: list[dict]) -> dict:
        files = {spec.file_name(): [] for spec in DATASET}
        for row in staged_rows:
            files.get(row["file_name"], []).append(row["line"])
        entries = [
            (f"part{index % 5}/{name}", pick("\n", "\r\n").join(lines))
            for name, lines in files.items()
        ]
        content = archive(*entries)[:-1] if index == 2 else archive(*entries)
        return {
            "archive_id": 7 * index - 12,
            "path": "same name.tgz",
            "content": content,
        }

    factories = {
        "business": make_business,
        "review": make_review,
        "user": make_user,
        "tip": make_post,
        "checkin": make_checkin,
    }
    businesses = [make_business() for _ in range(160)]
    changes = [make_change(i) for i in range(400)]
    staged_lines = [make_staged_line() for _ in range(900)]
    return {
        "businesses": businesses,
        "businesses_next": [
            pick(row, row, row | {"state": None}, make_business())
            for row in businesses[20:]
        ],
        "reviews": [make_review() for _ in range(2500)],
        "reviewers": [make_user() for _ in range(90)],
        "tips": [make_post() | {"likes": pick(0, 1, None)} for _ in range(200)],
        "checkins": [make_checkin() for _ in range(80)] * 2,
        "review_feed": rng.sample(changes + changes[:60], 460),
        "staged_lines": staged_lines,
        "dump_archives": [make_archive_row(i, staged_lines[i::6]) for i in range(6)],
    }
