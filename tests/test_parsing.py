"""Tests for parsing timestamps and rider IDs. The edge-case strings are synthetic."""

import random
import re
from datetime import datetime
from fractions import Fraction

from slotcast.functions.parsing import parse_booking_time, parse_rider_id
from slotcast.schemas import TEXT, schema_of
from slotcast.sources.small_tables import create_small_table


def parse_texts(spark, parse_fn, texts):
    df = create_small_table(spark, [[text] for text in texts], schema_of(text=TEXT))
    return dict(zip(texts, df.select(parse_fn("text")).toArrow()[0].to_pylist()))


def reference_parse_rider_id(text):
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    value = Fraction(text.strip())
    return int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None


def test_rider_ids_are_parsed_by_exact_numeric_value(spark):
    expected = {
        **dict.fromkeys(
            ["12", "012", "+12", " 12  ", "12.0", "12.", "1.2e1", "1200E-2", ".12e+2"],
            12,
        ),
        **dict.fromkeys(["0", "-0", "0.000", "0e99999999999999999999"], 0),
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "12.5",
                "1,200",
                "guest",
                "NaN",
                "１２",
                "1 2",
                "12\n",
                "1e",
                ".",
                "12L",
            ]
        ),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e19",
                "1e99999999999",
                "1e-2147483648",
                "12." + "0" * 60 + "1",
            ]
        ),
        "-1": -1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        "900000000000000601.0": 900000000000000601,
        "0" * 3000 + "7": 7,
        "0." + "0" * 2999 + "7e3000": 7,
    }
    assert parse_texts(spark, parse_rider_id, list(expected)) == expected


def test_rider_id_parsing_matches_rational_reference(spark):
    rng = random.Random(3)

    def random_digits(max_length):
        return "".join(rng.choices("0000123456789", k=rng.randint(0, max_length)))

    texts = [
        rng.choice(["", "", "-", "+", " "])
        + random_digits(20)
        + rng.choice(["", "." + random_digits(4)])
        + rng.choice(["", f"e{rng.randint(-22, 22)}"])
        for _ in range(3000)
    ]
    assert parse_texts(spark, parse_rider_id, texts) == {
        text: reference_parse_rider_id(text) for text in texts
    }


def test_only_valid_timestamps_in_exact_format_are_parsed(spark):
    valid = ["2020-02-29 23:59:59", "0001-01-01 00:00:00", "2020-09-27 03:00:00"]
    invalid = [
        None,
        "",
        "2021-02-29 10:00:00",
        "2020-13-01 10:00:00",
        "2020-01-00 10:00:00",
        "0000-01-01 10:00:00",
    ]
    invalid += [
        "2020-01-01 24:00:00",
        "2020-01-01 23:59:60",
        "2020-01-01 10:00",
        " 2020-01-01 10:00:00",
    ]
    invalid += [
        "2020-01-01 10:00:00.0",
        "2020-01-01 10:00:00\n",
        "２０２０-01-01 10:00:00",
        "1585834410",
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert parse_texts(spark, parse_booking_time, list(expected)) == expected
