import random
import unicodedata
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from quadmart.functions.numbers import mean_or_zero, rounded_quotient
from quadmart.functions.parsing import parse_json_object, parse_as
from quadmart.functions.text import fill_template, fold
from quadmart.functions.times import (
    timestamp_ntz_literal,
    seconds_between,
    format_to_minute,
)
from quadmart.model.tables import FEE, ID, TIME
from tests import one_by_one
from tests.support import at, create_df


def evaluate(spark, expression, inputs, schema="x string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0] for row in create_df(spark, rows, schema).select(expression).collect()
    ]


def test_fold_matches_unicode_decomposition(spark):
    unicode_3_2 = unicodedata.ucd_3_2_0
    chars = [c for c in map(chr, range(0x30000)) if unicode_3_2.category(c)[0] != "C"]
    texts = [
        " ".join(chars[start : start + 500]) for start in range(0, len(chars), 500)
    ]
    texts += [
        "Cálculo",
        "Cálculo ",
        "AÑO",
        "İstanbul",
        "Straße Ø",
        "a b\t",
        "",
        "🙂\n한글",
    ]

    assert evaluate(spark, fold("x"), [*texts, None]) == [
        *map(one_by_one.fold, texts),
        None,
    ]


def test_fill_template_returns_null_if_any_value_is_null(spark):
    message = fill_template("${x} for {y}.", {"x": col("x"), "y": lit(7)})

    assert evaluate(spark, message, ["{1}", None]) == ["${1} for 7.", None]


def test_exact_quotient_is_rounded_half_away_from_zero(spark):
    rng = random.Random(1)
    cases = [(1, 2), (-1, 2), (5 * 10**13 - 1, 10**14), (5 * 10**13, 10**14)]
    cases += [(rng.randint(-(10**9), 10**9), rng.randint(1, 40)) for _ in range(300)]

    def compute_expected(unscaled, divisor):
        rounded = int(abs(Fraction(unscaled, divisor)) + Fraction(1, 2))
        return Decimal(rounded if unscaled > 0 else -rounded).scaleb(-4)

    inputs = [(Decimal(unscaled).scaleb(-4), divisor) for unscaled, divisor in cases]
    quotient = rounded_quotient(col("a"), col("b"), 4)
    assert evaluate(spark, quotient, inputs, "a decimal(22,4), b long") == [
        compute_expected(*c) for c in cases
    ]


def test_mean_of_no_ratings_is_zero(spark):
    inputs = [(Decimal("8.5"), 2), (Decimal("10.0"), 1), (None, 0), (None, None)]
    means = evaluate(
        spark, mean_or_zero(col("a"), col("b")), inputs, "a decimal(13,1), b long"
    )

    assert list(map(str, means)) == ["4.3", "10.0", "0.0", "0.0"]


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            FEE,
            {"5": 5, "-0.5": Decimal("-0.5")},
            ["", " 5", "5\n", "1.234", "1e2", "123456789", "٥"],
        ),
        (ID, {"007": 7, str(2**63 - 1): 2**63 - 1}, ["1.0", "+1", str(2**63)]),
        (
            TIME,
            {"2024-02-29 23:59:59": at("2024-02-29 23:59:59")},
            [
                "2026-02-29 00:00:00",
                "2026-01-01",
                "2026-01-01T00:00:00",
                "2026-01-01 00:00:60",
            ],
        ),
    ],
)
def test_parse_as_returns_null_for_malformed_or_lossy_input(
    spark, kind, fitting, unfit
):
    parsed = evaluate(spark, parse_as(col("x"), kind), [*fitting, *unfit])

    assert parsed == [*fitting.values(), *[None] * len(unfit)]


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    # Deliberately invalid test inputs.
    invalid = [
        None,
        "",
        "[]",
        '{"a": "b"',
        '{"a": "b"}}',
        "{'a': 'b'}",
        '{"a": "b"}]',
        '"{}"',
    ]
    invalid += [
        '{"a": "b"}] junk }',
        '{"a": "b"},{}]}',
        "{},",
        "{},{}",
        "{}{}",
        '{"a": "',
        "null",
    ]
    fields = parse_json_object(col("x")).cast("map<string,string>")
    actual = evaluate(spark, fields, ['{"a": null, "b": "\\u00f1"}', " {} ", *invalid])

    assert actual == [{"a": None, "b": "ñ"}, {}, *[None] * len(invalid)]


def test_timestamp_functions_ignore_session_daylight_saving_time(wary_spark):
    before_dst_gap = timestamp_ntz_literal(at("2026-03-08 01:30:00"))
    in_dst_gap = timestamp_ntz_literal(at("2026-03-08 02:30:59"))
    result_df = wary_spark.range(1).select(
        seconds_between(before_dst_gap, in_dst_gap),
        format_to_minute(in_dst_gap),
    )

    assert tuple(result_df.first()) == (3659, "2026-03-08 02:30")
