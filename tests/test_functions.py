"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, explode, expr, parse_json, struct, to_json

from tests.support import parse_datetime, create_df
from tillworks.functions.dates import (
    hour_start,
    in_last_days,
    month_start,
    week_start,
    whole_years_between,
)
from tillworks.functions.json_objects import (
    has_key,
    get_json_integer,
    json_equals,
    get_json_string,
    parse_json_objects,
)
from tillworks.functions.numbers import format_bytes, rounded_ratio
from tillworks.functions.text import parse_as, statement_fingerprint


def check(spark, schema, expression, cases, preprocess=lambda rows: rows):
    """Assert the result of `expression` for each case, a tuple of input values followed by the expected value."""
    inputs = [case[:-1] for case in cases]
    results = preprocess(create_df(spark, schema, inputs)).select(expression).collect()
    assert [
        (*input_row, value) for input_row, (value,) in zip(inputs, results)
    ] == cases


def test_format_bytes(spark):
    cases = [
        (None, None),
        (0, "0 bytes"),
        (10239, "10239 bytes"),
        (10240, "10 kB"),
        (10752, "11 kB"),
        (-10752, "-11 kB"),
        (10485247, "10239 kB"),
        (10485248, "10 MB"),
        (100 * 2**40, "100 TB"),
        (2**63 - 1, "8192 PB"),
        (-(2**63), "-8192 PB"),
    ]
    check(spark, "n bigint", format_bytes(col("n")), cases)


def test_rounded_ratio_rounds_once_half_away_from_zero(spark):
    cases = [
        (1, 200, Decimal("0.01")),
        (-1, 200, Decimal("-0.01")),
        (10**12 - 1, 2 * 10**14, Decimal("0.00")),
        (2, 3, Decimal("0.67")),
        (1, 0, None),
    ]
    check(spark, "a bigint, b bigint", rounded_ratio(col("a"), col("b")), cases)


def test_whole_years_between(spark):
    cases = [
        (parse_datetime("2020-02-29"), parse_datetime("2022-02-28"), 1),
        (parse_datetime("2020-02-29 12:00"), parse_datetime("2022-03-01"), 2),
        (
            parse_datetime("2020-06-01 12:00"),
            parse_datetime("2022-06-01 11:59:59.999999"),
            1,
        ),
        (parse_datetime("2020-06-01 12:00"), parse_datetime("2022-06-01 12:00"), 2),
        (None, None, None),
    ]
    check(
        spark, "a timestamp_ntz, b timestamp_ntz", whole_years_between("a", "b"), cases
    )


def test_timestamp_truncation_ignores_dst_gap(spark):
    period_starts = array(hour_start("t"), week_start("t"), month_start("t"))
    cases = [
        (
            parse_datetime("2025-03-09 02:30"),
            [
                parse_datetime("2025-03-09 02:00"),
                parse_datetime("2025-03-03"),
                parse_datetime("2025-03-01"),
            ],
        )
    ]
    check(spark, "t timestamp_ntz", period_starts, cases)


def test_in_last_days_has_exclusive_lower_bound_and_no_upper_bound(spark):
    cases = [
        (parse_datetime("2024-03-01"), False),
        (parse_datetime("2024-03-01 00:00:00.000001"), True),
        (parse_datetime("2999-01-01"), True),
    ]
    check(spark, "t timestamp_ntz", in_last_days("t", 30, date(2024, 3, 31)), cases)


def test_in_last_days_defaults_to_today(spark, monkeypatch):
    monkeypatch.delenv("TILLWORKS_RUN_DATE")
    timestamps_df = spark.range(1).select(
        explode(expr("array(localtimestamp(), localtimestamp() - INTERVAL 3 DAYS)"))
    )
    assert [
        row[0] for row in timestamps_df.select(in_last_days("col", 1)).collect()
    ] == [True, False]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            [
                ("-7", -7),
                ("2147483648", None),
                ("1.5", None),
                ("", None),
                ("true", None),
            ],
        ),
        (
            "decimal(10,2)",
            [
                ("1.005", Decimal("1.01")),
                ("-0.005", Decimal("-0.01")),
                ("2.5E1", Decimal("25.00")),
                ("99999999.994999999999999", Decimal("99999999.99")),
                ("99999999.995", None),
                ("1e999999999", None),
                ("12,50", None),
                ("NaN", None),
                ("١٢", None),
            ],
        ),
        (
            "timestamp_ntz",
            [
                ("2024-02-29 23:59:59", parse_datetime("2024-02-29 23:59:59")),
                ("2025-02-29 00:00:00", None),
                ("2025-01-01 24:00:00", None),
                ("2025-01-01T00:00:00", None),
                ("2025-01-01 00:00:00\n", None),
                ("0000-01-01 00:00:00", None),
                ("2025", None),
            ],
        ),
    ],
)
def test_parse_as(spark, data_type, cases):
    check(spark, "text string", parse_as(col("text"), data_type), cases)


def test_statement_fingerprint(spark):
    cases = [
        (
            "SELECT a1 FROM t_2 WHERE b = 'it''s 3' AND c = $12",
            "select a1 from t_2 where b = ? and c = ?",
        ),
        (" x\tIN (1,2.5 ,\n'a') -- Ü 4 ", "x in (?) -- Ü ?"),
        ("'open 5", "'open ?"),
        (f"IN ({', '.join(['7'] * 100_000)})", "in (?)"),
    ]
    check(spark, "text string", statement_fingerprint("text"), cases)


def parsed(rows):
    return parse_json_objects(rows, **{name: col(name) for name in rows.columns})


def test_parse_json_objects_accepts_only_a_single_well_formed_object(spark):
    # Synthetic, intentionally malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, 2',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    cases = [
        (text, False) for text in [*malformed, "[{}]", '"{}"', "null", "", None]
    ] + [("\n{ } ", True)]
    check(spark, "doc string", col("doc").isNotNull(), cases, parsed)


def test_json_field_extraction(spark):
    extracted_fields = struct(
        has_key("doc", "id"),
        get_json_string("doc", "id"),
        get_json_integer("doc", "id"),
    )
    cases = [
        ('{"id": -5}', (True, "-5", -5)),
        ('{"id": "5"}', (True, "5", None)),
        ('{"id": 5.25}', (True, "5.25", None)),
        ('{"id": 100.0}', (True, "100", 100)),
        ('{"id": 1e2}', (True, "100", 100)),
        ('{"id": -1.5E+12}', (True, "-1500000000000", -1_500_000_000_000)),
        ('{"id": 25e-1}', (True, "2.5", None)),
        ('{"id": "1.0"}', (True, "1.0", None)),
        ('{"id": 9223372036854775808}', (True, "9223372036854775808", None)),
        ('{"id": null}', (True, None, None)),
        ('{"ID": 5, "nested": {"id": 5}}', (False, None, None)),
    ]
    check(spark, "doc string", extracted_fields, cases, parsed)


@pytest.mark.parametrize("allowed_by_session", [False, True])
def test_duplicate_json_keys_keep_last_value(spark, settings, allowed_by_session):
    cases = [
        ('{"id": 1, "other": 1, "other": 2}', '{"id":1,"other":2}'),
        (
            '{"id": 1, "meta": [{"a": 1, "a": {"a": 2}}, {"a": 3}]}',
            '{"id":1,"meta":[{"a":{"a":2}},{"a":3}]}',
        ),
        (
            '{"id": {"x": "}"}, "s": "\\"id\\":", "\\u0069d" : null}',
            '{"id":null,"s":"\\"id\\":"}',
        ),
        # Synthetic, intentionally malformed JSON.
        ('{"id": tru, "id": 1}', None),
        ('{"id": 1 "id": 1}', None),
        ('{"id": 1, "id": 1}}', None),
        ('{"id": 1, "id": 1}, {}', None),
        ('{"id": 1, "id": 1}] }}', None),
        ('{"id": 1, "id": 1}] {"\\x": }', None),
    ]
    with settings({"spark.sql.variant.allowDuplicateKeys": allowed_by_session}):
        check(spark, "doc string", to_json("doc"), cases, parsed)


def test_json_equals_compares_by_value(spark):
    cases = [
        (
            '{"a": 1.50, "b": {"x": [1, 2], "y": null}}',
            '{"b":{"y":null,"x":[1.0,2]},"a":1.5}',
            True,
        ),
        (
            '{"a": [1e2, 2.5e-7, 1E+12]}',
            '{"a": [100, 0.00000025, 1000000000000]}',
            True,
        ),
        ('{"a": "\\u00e9"}', '{"a": "é"}', True),
        ('{"a": 1e-30}', '{"a": 2e-30}', False),
        ('{"a": "1.0,", "b": 1e0}', '{"a": "1,", "b": 1e0}', False),
        ('{"a": 9007199254740993}', '{"a": 9007199254740992}', False),
        ('{"a": 5}', '{"a": "5"}', False),
        ('{"a": [1, 2]}', '{"a": [2, 1]}', False),
        ('{"a": null}', "{}", False),
    ]
    scalar_cases = [
        ("5", '"5"', False),
        ("true", '"true"', False),
        ("{}", '"{}"', False),
        ("null", '"null"', False),
    ]
    scalar_cases += [
        ("null", "null", True),
        ("5", "5e0", True),
        ("null", None, False),
        (None, None, True),
    ]
    check(
        spark,
        "x string, y string",
        json_equals(parse_json("x"), parse_json("y")),
        cases + scalar_cases,
    )
