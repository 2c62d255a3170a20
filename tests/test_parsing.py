"""Test that feed parsing matches the pure-Python reference model."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermill.functions import parsing
from ordermill.functions.dates import utc_day
from ordermill.functions.money import mean_amount
from ordermill.functions.text import is_valid_email, normalized_email, quoted
from ordermill.schema import Field
from tests.support import model

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Synthetic edge cases, both valid and invalid, for each input format.
TIMES = """2024-03-01|2024/03/01|2024-03/01|2024-3-1|2024-02-29|2023-02-29|0000-01-01|0001-01-01|\
1582-10-10|9999-12-31T23:59:59.999999-18:00|0001-01-01T00:00:00+18:00|2024-03-01T00:30:00+02:00|\
2024-03-10 02:30:00|2024-11-03 01:30:00|2024-03-01T24:00:00|2024-03-01T23:59:60|2024-03-01T10:00|\
2024-03-01T10:00:00.1234567|2024-03-01T10:00:00.|2024-03-01T10:00:00.5Z|2024-03-01Z|12:30:00|\
2024-03-01T10:00:00+18:01|2024-03-01T10:00:00+02:60|2024-03-01T10:00:00-00:00|2024-03-01t10:00:00|\
2024-03-01T10:00:00+0200|2024-03-01  10:00:00|  2024-03-01 |\t2024-03-01|2024-03-01\n|2024|now|\
２０２４-03-01|1969-12-31T23:59:59.999999Z""".split(
    "|"
)
NUMBERS = """0|-0|+0.0|.0|0.|.|-|1|+1| 7. |.5|-.5|1.005|-1.005|1.0049999999999999999999999999999999\
9999999999|0.004|0.005|125e-2|5E-3|4.9e-3|1e|e1|1e+2|0e50|1e-999999999|1e999999999|-1e-400|1e10|\
9999999999.99|9999999999.994|9999999999.995|999999999999e-2|2147483647|2147483648|-2147483648|\
000000000000000000000000000000000000000000012|2.0|1,204.50|1_000|NaN|Infinity|0x10|1d|1f|\t1|1\n|\
٣|1 2""".split(
    "|"
)
FLAGS = "true|TRUE| t |Yes|y|1|false|F|no|N|0|2|yeſ|\ttrue|on|  ".split("|")
EMAILS = """a@b.co|A.B+c@Shop.TEST|\u00a0a@b.co\u3000|\x1ca@b.co\x85|\u200ba@b.co|a@b.c|a@b|@b.co|\
a@@b.co|a b@c.de|a@b.co\n|a@b.co\nx|\u212a@b.co|İ@b.co|é@b.co|a@b.c0|a@-.co""".split(
    "|"
)


def read(spark, expression: str, texts: list[str | None]) -> dict:
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return dict(df.selectExpr("text", expression).collect())


def micros(text: str | None) -> int | None:
    timestamp = model.timestamp(text)
    return timestamp and (timestamp - EPOCH) // timedelta(microseconds=1)


PARSER_CASES = {
    "timestamp": (f"unix_micros({parsing.as_timestamp('text')})", micros, TIMES),
    "date": (parsing.as_date("text"), model.day, TIMES),
    "integer": (parsing.as_integer("text"), model.integer, NUMBERS),
    "money": (parsing.as_money("text"), model.money, NUMBERS),
    "non_positive": (parsing.is_non_positive("text"), model.non_positive, NUMBERS),
    "flag": (
        parsing.typed_value(Field("text", "boolean", default="true")),
        model.flag,
        FLAGS,
    ),
    "email": (
        f"IF({is_valid_email(normalized_email('text'))}, {normalized_email('text')}, NULL)",
        model.email,
        EMAILS,
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parser_matches_reference_on_edge_cases(spark, configure, kind, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expression, reference_parser, texts = PARSER_CASES[kind]
    texts = [*texts, None, "", " "]
    assert read(spark, expression, texts) == {
        text: reference_parser(text) for text in texts
    }


@pytest.mark.parametrize("kind", PARSER_CASES)
@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rng=st.randoms(use_true_random=True))
def test_parser_matches_reference_on_single_character_mutations(spark, kind, rng):
    expression, reference_parser, seeds = PARSER_CASES[kind]
    texts = []
    for seed in rng.choices(seeds, k=400):
        index = rng.randrange(len(seed) + 1)
        texts.append(
            seed[:index]
            + rng.choice([*"0159+-./:eTZ @", ""])
            + seed[index + rng.randrange(2) :]
        )
    assert read(spark, expression, texts) == {
        text: reference_parser(text) for text in texts
    }


def test_utc_day_converts_timestamp_to_utc_date(spark):
    days = read(spark, f"string({utc_day(parsing.as_timestamp('text'))})", TIMES)
    assert days["2024-03-01T00:30:00+02:00"] == "2024-02-29"
    assert days["2024-03-01"] == "2024-03-01"
    assert days["1969-12-31T23:59:59.999999Z"] == "1969-12-31"


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("100.00", 20_001, "0.00"),
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
    ],
)
def test_mean_amount_rounds_half_away_from_zero_only_once(spark, total, count, mean):
    assert spark.sql(f"SELECT {mean_amount(total, f'{count}L')}").first()[0] == Decimal(
        mean
    )


def test_quoted_text_round_trips_through_sql(spark):
    text = "it's a \\n \\' %"
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text
