"""Tests for strict JSON Lines parsing. The malformed lines are synthetic."""

import json
from collections import defaultdict
from contextlib import suppress

import pytest
from starloom.operators.keys import NullKeyError
from starloom.quality.deliveries import parse_with_schema, quarantine_staged_lines
from starloom.quality.schemas import infer_field_types, infer_staged_schema
from starloom.sources.tables import STAGED_LINE
from tests.comparing import assert_rows
from tests.dumps import read_table

INVALID_JSON_OBJECTS = [
    '{"n": 1',
    '{"n": 1} x',
    '{"n": 1}{"n": 2}',
    '{"n": 1}, {"n": 2}',
    '{"n": 1}]}',
    '{"n":1}],"x":[',
    '{"n":1}],"closed":true} junk',
    '{"n": 1}, "line": {"n": 2}',
    '{"n": 1}}, "x": {"line": {}',
    '{"n": 1}}} junk',
    '{"user_id":"u2","ok":true} junk',
    '{"business_id":"b2","categories":"none"} junk',
    '[{"n": 1}]',
    '{"n": 1,}',
    "{'n': 1}",
    "{n: 1}",
    '{"n": 01}',
    '{"n": NaN}',
    '{"other": "\\q"}',
    '{"other": tru}',
    "null",
    "7",
    '"text"',
    "\u00a0",
]


def make_lines_df(spark, lines):
    rows = [(i, "f", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "id int, file_name string, line string")


def test_lines_other_than_a_single_json_object_are_corrupt(spark):
    parsed_df = parse_with_schema(
        make_lines_df(spark, INVALID_JSON_OBJECTS).select("line"), "n bigint"
    )
    assert_rows(parsed_df, [("corrupt", None, line) for line in INVALID_JSON_OBJECTS])


def test_type_mismatch_nulls_only_the_affected_column(spark):
    cases = {
        ' {"s": "a\\u00e9", "x": 4, "n": 2, "more": [{}]}\t': ("ok", "aé", 4.0, 2),
        '{"x": 35e-1, "n": null, "N": "other field"}': ("ok", None, 3.5, None),
        '{"n": "first", "n": 9223372036854775807}': ("ok", None, None, 2**63 - 1),
        "{}": ("ok", None, None, None),
        '{"s": "a", "x": "4", "n": 2}': ("mistyped", "a", None, 2),
        '{"x": 1, "n": 2.0}': ("mistyped", None, 1.0, None),
        '{"x": true, "n": 9223372036854775808}': ("mistyped", None, None, None),
    }
    parsed_df = parse_with_schema(
        make_lines_df(spark, [*cases, "", " \t"]).drop("file_name"),
        "s string, x double, n bigint",
    )
    assert_rows(
        parsed_df, [(i, *values, None) for i, values in enumerate(cases.values())]
    )


def test_inferred_field_types_widen_to_fit_all_values(spark):
    cases = [
        (["1", "-9223372036854775808", "null"], "bigint"),
        (["1", "9223372036854775808"], "decimal"),
        (["1" + "0" * 45], "decimal"),
        (["1", "4.0"], "double"),
        (["1e2"], "double"),
        (["10000000000000000000000.0"], "double"),
        (["9223372036854775808", "0.5"], "double"),
        (["true", "false"], "boolean"),
        (["{}", '{"a": [1.5]}'], "struct"),
        (['"1"', '"2016-01-01"'], "string"),
        (["1", "true"], "string"),
        (["1", '""'], "string"),
        (["[]", "1"], "string"),
        (["null"], "string"),
        (["[]", "[null]"], "array<string>"),
        (["[]", "[1, null]"], "array<bigint>"),
        (["[1, 4.0]"], "array<double>"),
        (["[1, 99999999999999999999]"], "array<decimal>"),
        (['[1, "a"]'], "array<string>"),
        (["[[]]", "[1]"], "array<string>"),
        (['[{"a": 1}, {"b": 2}]', "[]"], "array<struct>"),
        (["[[], [1]]", "[[0.5]]", "[]"], "array<array<double>>"),
    ]
    lines = [
        f'{{"f.{i}": {value}}}'
        for i, (values, _) in enumerate(cases)
        for value in values
    ]
    expected = [
        ("f", f"f.{i}", dtype, len(values) - values.count("null"))
        for i, (values, dtype) in enumerate(cases)
    ]
    assert_rows(
        infer_field_types(
            make_lines_df(
                spark, [*lines, *INVALID_JSON_OBJECTS, '{"F.0": "first", "F.0": true}']
            )
        ),
        [*expected, ("f", "F.0", "boolean", 1)],
    )


def infer_expected_type(values: list) -> str:
    types = {type(value) for value in values}
    if types == {list}:
        return f"array<{infer_expected_type([element for value in values for element in value if element is not None])}>"
    if float in types and types <= {int, float}:
        return "double"
    return (
        {int: "bigint", bool: "boolean", dict: "struct"}.get(types.pop(), "string")
        if len(types) == 1
        else "string"
    )


def test_staged_schema_matches_python_reference(spark, any_dump):
    values_by_field = defaultdict(list)
    for row in read_table(any_dump, STAGED_LINE):
        with suppress(ValueError, AttributeError):
            for field, value in json.loads(row["line"]).items():
                values_by_field[row["file_name"], field] += (
                    [] if value is None else [value]
                )
    expected = [
        (*field, infer_expected_type(values), len(values))
        for field, values in values_by_field.items()
    ]
    assert_rows(infer_staged_schema(spark, any_dump), expected)


def test_quarantine_partitions_by_file_and_reason_unless_strict_key_check_fails(
    spark, dump_of, tmp_path
):
    lines = [
        ("user.json", '{"user_id": 7}'),
        ("user.json", '{"user_id": "\\u0061"}'),
        ("user.json", '{"user_id":"a"}'),
    ]
    dump = dump_of(
        staged_lines=[
            {"file_name": name, "line": line} for name, line in [*lines, ("../x", "")]
        ]
    )
    with pytest.raises(NullKeyError):
        quarantine_staged_lines(spark, dump, str(tmp_path / "q"), strict_keys=True)
    assert not list(tmp_path.iterdir())
    rejected_df = quarantine_staged_lines(spark, dump, str(tmp_path / "q")).select(
        "line_no", "reason", "kept_line_no"
    )
    assert_rows(
        rejected_df,
        [(1, "null_key", None), (2, "superseded", 3), (4, "unknown_file", None)],
    )
    assert (tmp_path / "q" / "file=user.json" / "reason=superseded").is_dir()
