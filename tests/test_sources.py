"""Test the source readers on real files containing synthetic data, including malformed lines."""

import csv
import gzip
import io
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.crosscheck import build_crosscheck_sql
from ordermill.schema import CUSTOMERS, ORDERS, TABLES
from ordermill.sources import queries
from ordermill.sources.csv_files import read_csv
from ordermill.sources.dataset import LINE_SCHEMA, Dataset
from ordermill.sources.feed_files import ReadOptions, read_feed
from ordermill.sources.jsonl_files import malformed_lines, parse_json_lines, read_jsonl
from ordermill.sources.large_json import top_level_fields
from ordermill.sources.lines import (
    number_lines,
    read_lines,
    restore_files,
    with_decoded_file_names,
)
from ordermill.sources.multiline import join_quoted_lines
from tests.support.datasets import write_dataset
from tests.support.results import assert_same_rows, duckdb_result

DAY = date(2024, 5, 1)
HEADER = "customer_id,email,full_name,signup_date,country_code,is_active"

JSON_LINES = [
    "{}",
    ' \t{"order_id": 1} ',
    '{"order_id": 2, "total_amount": 1.00499999999999999999, "status": 1.50}',
    '{"order_id": " 3 ", "customer_id": 2.0, "currency": "", "status": null}',
    '{"order_id": 9223372036854775808, "total_amount"  :125e-2, "ORDER_TS": "x"}',
    '{"status": "say \\"n\\": 5 \\u00e9\\\\", "gift": {"order_id": 7, "tags": ["}"]}}',
    '{"error": "none", "line": 1, "unused": [1], "_corrupt_record": "x", "": 0}',
    '{"note": 1, "note": 2}',
    '{"order_id": 1',
    '{"order_id": 1}}',
    '{"order_id": 1}]',
    '{"order_id": 1},',
    '{"order_id": 1}, {"order_id": 2}',
    '{"order_id": 1}, "more": 2',
    '{"order_id": 1} {"order_id": 2}',
    '{"order_id": 1} // sent twice',
    '{"order_id": 1,}',
    '{"order_id": 01}',
    '{"order_id": +1}',
    '{"total_amount": .5}',
    '{"total_amount": 5.}',
    '{"total_amount": NaN}',
    '{"note": -Infinity}',
    '{"note": "a\tb"}',
    '{"note": "\\x"}',
    '{"note": [1,]}',
    '{"note": True}',
    "{'order_id': 1}",
    "{order_id: 1}",
    '[{"order_id": 1}]',
    "null",
    '""',
    "504",
]


def is_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line, parse_constant=int), dict)
    except ValueError:
        return False


def customers(spark, path, **options):
    return read_csv(spark, path, CUSTOMERS, DAY, **options)


def test_csv_columns_are_mapped_by_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"\n  \n{HEADER}\r\n1,a@x.test,Ann,2024-01-01,NA,true\r\n"
    )
    (tmp_path / "b.csv").write_text(
        '\ufeff"is_active",note,email,email,country_code,signup_date,full_name,customer_id\n'
        "no,-,b@x.test,ignored,DE,2024-01-02,Bo, 2 \n",
        encoding="utf-8",
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n3".encode()))
    (tmp_path / "notes.txt").write_text("not a feed")

    scan = customers(spark, tmp_path / "*.csv*")

    assert scan.losses() == (0, 0, None)
    assert_same_rows(
        scan.records,
        [
            (DAY, 1, "a@x.test", "Ann", "2024-01-01", "NA", "true"),
            (DAY, 2, "b@x.test", "Bo", "2024-01-02", "DE", "no"),
            (DAY, 3, None, None, None, None, None),
        ],
    )


def test_csv_preserves_field_text(spark, tmp_path):
    names = {
        '"Bo, ""the"" elder"': 'Bo, "the" elder',
        '""""': '"',
        '""': None,
        "": None,
        "  ": "  ",
        '5" nail': '5" nail',
        ' "spaced"': ' "spaced"',
        '"ends in \\"': "ends in \\",
        "#null": "#null",
        '"' + '""x,' * 20_000 + '"': '"x,' * 20_000,
    }
    lines = [f"{n},,{raw_name},,DE" for n, raw_name in enumerate(names)]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines]))

    df = customers(spark, tmp_path).records.select(
        "customer_id", "full_name", "country_code"
    )

    assert_same_rows(df, [(n, name, "DE") for n, name in enumerate(names.values())])


def test_multiline_option_allows_newlines_in_quoted_fields(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    names = ["Ann", "Ann\nBo", '"Ann",\n\n"Bo"\n', "\n"]
    rows = [(n, "a\nb" if n % 3 else None, names[n % 4]) for n in range(100)]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([CUSTOMERS.columns, *rows])

    scan = customers(spark, tmp_path, multiline=True)

    assert_same_rows(scan.records.select("customer_id", "email", "full_name"), rows)


def test_custom_time_formats_normalize_only_matching_values(spark, tmp_path):
    times = {
        " 03.11.2024 01:30 ": "2024-11-03 01:30:00",
        "Mar 1 2024 00:30 +0200": "2024-02-29 22:30:00",
        "2024-03-01T10:00:00+02:00": "2024-03-01T10:00:00+02:00",
        "30.02.2024 01:30": "30.02.2024 01:30",
    }
    (tmp_path / "a.jsonl").write_text(
        "\n".join(json.dumps({"order_ts": text}) for text in times)
    )
    options = ReadOptions(time_formats=["dd.MM.yyyy HH:mm", "MMM d yyyy HH:mm Z"])

    scan = read_feed(spark, tmp_path, ORDERS, DAY, options)

    assert_same_rows(
        scan.records.select("order_ts"), [(text,) for text in times.values()]
    )


def test_file_restored_in_parts_is_read_as_single_file(spark, awkward, tmp_path):
    restore_files(
        Dataset(spark, awkward).lines(CUSTOMERS), str(tmp_path / "in"), lines_per_part=4
    )
    expected = duckdb_result(awkward, build_crosscheck_sql("scan_customers_csv"))
    assert_same_rows(read_csv(spark, tmp_path / "in", CUSTOMERS).records, expected)


def test_unmatched_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        customers(spark, tmp_path / "*.csv")


def test_null_markers_are_configurable(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,,N/A,,NA")
    row = customers(spark, tmp_path, null_words=["N/A"]).records.first()
    assert (row.full_name, row.country_code) == (None, "NA")


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (HEADER.replace("email", "Email") + "\n1", "its header lacks email"),
        (f"1,2\n{HEADER}", "its header lacks customer_id"),
        (f"{HEADER}\n1\n2,,,,,,", "a line has more fields"),
        (f'{HEADER}\n1,,"Ann\nBo"', "a quoted field does not end"),
        ("\n \n", "it has no header"),
        ("", "it has no header"),
    ],
)
def test_malformed_csv_file_is_reported_and_skipped(spark, tmp_path, content, problem):
    (tmp_path / "bad.csv").write_text(content)
    (tmp_path / "good.csv").write_text(f"{HEADER}\n7")

    scan = customers(spark, tmp_path)

    skipped = [line for line in content.splitlines() if line.strip()]
    assert (
        scan.losses()[:2] == (1, len(skipped))
        and f"bad.csv: {problem}" in scan.losses().example
    )
    assert_same_rows(scan.lost_lines.select("line_text"), zip(skipped))
    assert [row.customer_id for row in scan.records.collect()] == [7]


def test_file_splits_preserve_header_and_line_numbers(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [HEADER] + [
        HEADER if n % 100 == 99 else f"{n},p{n}@x.test" for n in range(400)
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assert read_lines(spark, tmp_path).rdd.getNumPartitions() > 5

    emails_df = customers(spark, tmp_path).records.select("email")
    numbered_df = number_lines(read_lines(spark, tmp_path)).select(
        "file_line", "line_text"
    )

    assert_same_rows(emails_df, [(line.split(",")[1],) for line in lines[1:]])
    assert_same_rows(numbered_df.dropna(), enumerate(lines, start=1))


def test_json_line_must_be_single_valid_object(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("\n".join(["", " \t", *JSON_LINES]))

    malformed_df = malformed_lines(number_lines(read_lines(spark, tmp_path)))

    invalid_lines = [
        (n, line) for n, line in enumerate(JSON_LINES, start=3) if not is_object(line)
    ]
    expected = [(n, line, n == invalid_lines[0][0]) for n, line in invalid_lines]
    assert_same_rows(
        malformed_df.select("file_line", "line_text", "first_in_file"), expected
    )


def test_json_file_and_line_parsers_preserve_numeric_literals(spark, tmp_path):
    (tmp_path / "good one.jsonl").write_text(
        "\n".join([" \t", *filter(is_object, JSON_LINES)])
    )
    (tmp_path / "bad one.jsonl").write_text('{"order_id": 8}\n{"order_id": 9}{}')
    null_row = (None,) * 6
    expected = [
        *[null_row] * 3,
        (1, None, None, None, None, None),
        (2, None, None, "1.50", "1.00499999999999999999", None),
        (3, None, None, None, None, None),
        (None, None, None, None, "125e-2", None),
        (None, None, None, 'say "n": 5 é\\', None, None),
    ]

    scan = read_jsonl(spark, tmp_path, ORDERS, DAY)
    parsed_df = parse_json_lines(read_lines(spark, tmp_path / "good one.jsonl"), ORDERS)

    assert scan.losses()[:2] == (1, 2)
    assert_same_rows(scan.records.select(ORDERS.columns), expected)
    assert_same_rows(parsed_df.filter("NOT malformed").select(ORDERS.columns), expected)


@pytest.mark.parametrize(
    ("path", "found"),
    [
        ("", range(7)),
        ("*", range(7)),
        ("*.csv", [0, 1, 2, 6]),
        ("_re sent", [5]),
        ("Kopie [2] 50%.csv", [6]),
    ],
)
def test_reads_hidden_nested_and_special_character_paths(spark, tmp_path, path, found):
    names = [
        "a.csv",
        "_late.csv",
        ".dot.csv",
        "sub/c.csv",
        "sub/deep/_d.csv",
        "_re sent/x/é+.csv",
    ]
    for n, name in enumerate(
        [*names, "Kopie [2] 50%.csv", "sub/_temporary/0/draft.csv"]
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"\ufeff{HEADER}\r\n{n}\r\n", encoding="utf-8")
    (tmp_path / "_SUCCESS").touch()

    scan = customers(spark, tmp_path / path)

    assert_same_rows(scan.records.select("customer_id"), zip(found))
    assert scan.losses().files == 0
    if not path:
        assert f"file:{tmp_path}/{names[-1]}" in {
            file.file_name for file in scan.files.collect()
        }


@pytest.mark.parametrize(
    ("names", "count"),
    [(["_late.csv"], 3000), ([f"_incoming/{n}.csv" for n in range(30)], 100)],
)
def test_hidden_files_are_read_in_parallel(spark, tmp_path, configure, names, count):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "_incoming").mkdir()
    ids = list(range(count))
    for name in names:
        (tmp_path / name).write_text("\n".join([HEADER, *map(str, ids)]))

    partition_ids_df = read_lines(spark, tmp_path).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]

    assert max(partition_sizes) < sum(partition_sizes) / 3
    actual_df = customers(spark, tmp_path).records.select("customer_id")
    assert_same_rows(actual_df, zip(ids * len(names)))


@pytest.mark.parametrize("range_bytes", [1, 2, 7])
def test_hidden_file_lines_are_preserved_across_splits(
    spark, tmp_path, configure, range_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(range_bytes)})
    # Synthetic input covering every line ending and an invalid UTF-8 byte.
    data = f"\ufeffa\r\n\r\n\ufeffé€\r{'long' * 9}\n\n\rÅ\x0c".encode() + b"\xff"
    lines = ["a", "", "\ufeffé€", "long" * 9, "", "", "Å\x0c\ufffd"]
    files = {
        "é 5%+.csv": data,
        "b.gz": gzip.compress(data),
        "mark": data[:3],
        "empty": b"",
    }
    (tmp_path / "_in").mkdir()
    for name, content in files.items():
        (tmp_path / "_in" / name).write_bytes(content)

    lines_df = with_decoded_file_names(number_lines(read_lines(spark, tmp_path))).drop(
        "batch_date"
    )

    paths = [f"file:{tmp_path}/_in/{name}" for name in files]
    expected = [
        (path, n, line) for path in paths[:2] for n, line in enumerate(lines, 1)
    ]
    assert_same_rows(lines_df.dropna(), expected)
    assert_same_rows(
        lines_df.filter("line_text IS NULL").select("file_name"), zip(paths)
    )


def test_restore_preserves_archived_file_names_and_content(spark, tmp_path):
    names = ["a/../_b.csv", ".c+%41 [1].gz", "x@part=1/name=y", "ü" * 150]
    lines = [(name, n, f"\ufeff{n}", DAY) for name in names for n in range(1, 6)]
    archive_df = spark.createDataFrame([*lines, ("empty", 1, None, DAY)], LINE_SCHEMA)

    restore_files(archive_df, str(tmp_path / "in box"), lines_per_part=2)

    restored_df = with_decoded_file_names(
        number_lines(read_lines(spark, tmp_path / "in box"))
    )
    assert_same_rows(restored_df.dropna(), lines)
    assert {line.file_name for line in restored_df.collect()} == {*names, "empty"}


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.sampled_from(JSON_LINES)
    | st.lists(st.sampled_from([*"{}[]:, 1-", '"a"', '"a":', "null"]), max_size=8).map(
        lambda tokens: '{"a":' + "".join(tokens) + "}"
    )
)
def test_large_json_validation_matches_reference_parser(line):
    assert (top_level_fields(line) is not None) == is_object(line)


def test_queries_handle_large_and_malformed_json_consistently(spark, tmp_path):
    extras = [
        f'"{"k" * 60_000}": 1',
        f'"n": {"9" * 5000}',
        f'"deep": {"[" * 30_000}{"]" * 30_000}',
    ]
    large = [
        f'{{"order_id": {n}, {key}, "total_amount": 1.005}}'
        for n, key in enumerate(extras)
    ]
    files = {
        "large": large,
        "cut": [large[2][:-1]],
        "marked": ['\ufeff{"order_id": 9}'],
    }
    lines = [
        (name, n, text, DAY)
        for name in files
        for n, text in enumerate(files[name], start=1)
    ]
    dataset_dir = write_dataset(tmp_path, orders_jsonl=lines)

    records_df = queries.scan_orders_jsonl(spark, dataset_dir).select(
        "order_id", "total_amount"
    )
    malformed_df = queries.malformed_order_lines(spark, dataset_dir).select("file_name")
    drift_df = queries.feed_schema_drift(spark, dataset_dir).filter(
        "problem = 'unexpected'"
    )

    assert_same_rows(records_df, [(n, Decimal("1.01")) for n in range(3)])
    assert_same_rows(malformed_df, [("cut",), ("marked",)])
    assert_same_rows(
        drift_df.select("field_name"), [("k" * 60_000,), ("n",), ("deep",)]
    )


def test_join_quoted_lines_matches_csv_reader_across_chunks(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices('"",,a', k=rng.randrange(6))) for _ in range(600)] + [
        'a"a'
    ]
    reader = csv.reader(f"{text}\n" for text in texts)
    expected = []
    while (start := reader.line_num) < len(texts):
        next(reader)
        expected.append((start + 1, "\n".join(texts[start : reader.line_num])))
    lines = [("a", n, text, DAY) for n, text in enumerate(texts, start=1)]

    joined_df = join_quoted_lines(
        spark.createDataFrame(lines, LINE_SCHEMA), chunk_lines=3
    )

    assert_same_rows(joined_df.select("file_line", "line_text"), expected)


def count_reference_records(feed_name: str, lines: list[str]) -> int | None:
    """Count a file's records with the standard library parsers; return None if it is malformed."""
    if feed_name == "orders":
        nonblank_lines = [line for line in lines if line.strip(" \t")]
        return len(nonblank_lines) if all(map(is_object, nonblank_lines)) else None
    buffer = io.StringIO("\n".join(lines).lstrip(" \n").removeprefix("\ufeff"))
    try:
        header, *rows = (
            r for r in csv.reader(buffer, strict=True) if ",".join(r).strip(" ")
        )
    except (csv.Error, ValueError):
        return None
    required_columns = next(
        table.columns for table in TABLES if table.name == feed_name
    )
    is_valid = set(header) >= set(required_columns) and all(
        len(row) <= len(header) for row in rows
    )
    return len(rows) if is_valid else None
