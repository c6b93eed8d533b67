"""Tests for reading and writing CSV. The malformed files are synthetic test data."""

import csv
import itertools
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duebook import schemas
from duebook.operators import cleaning, deliveries, line_breaks, star
from duebook.plans import feed
from duebook.sources import csv_files, text_lines
from duebook.sources.warehouse import UnfinishedTableError
from tests import plain_csv
from tests.helpers import (
    frame,
    collect_in_order,
    get_physical_plan,
    rows,
    session_settings,
    staged,
)

HEADER = ",".join(schemas.TRANSACTION_FIELDS)
SPARK_FAILURES = (Py4JJavaError, PySparkException)


def line(transaction_id, customer="C1", day="2023-01-15", premium="10.50"):
    return f"{transaction_id},{customer},P1,{day},Life,Active,{premium},Northmark,Monthly,Paid"


def write_file(path, *lines, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(text + line_end for text in lines).encode())
    return str(path)


def split_size_settings(spark, size):
    settings = {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.files.openCostInBytes": 0,
    }
    return session_settings(spark, settings if size else {})


@pytest.fixture
def tiny_splits(spark):
    with split_size_settings(spark, 2000):
        yield


@pytest.mark.parametrize("split_bytes", [None, 12_000])
def test_clean_csv_round_trips_arbitrary_text(spark, tmp_path, split_bytes):
    tokens = ["a", " ", '"', ",", "\n", "\r", "\\", "\x00", "#", "é", "NA"]
    combinations = (itertools.product(tokens, repeat=size) for size in range(4))
    texts = ["".join(parts) for parts in itertools.chain(*combinations)]
    extract_df = staged(
        spark,
        *(
            {"province": text, "payment_status": text}
            for text in [*texts, None, "long " * 50_000]
        ),
        {"transaction_date": "0001-01-01", "premium_amount": "-9999999999999999.99"},
    )
    csv_files.write_clean_csv(extract_df, str(tmp_path))
    with split_size_settings(spark, split_bytes):
        loaded_df = csv_files.read_clean_csv(spark, str(tmp_path))
    assert rows(loaded_df) == rows(star.staging(extract_df))


def test_write_clean_csv_overwrites_previous_extract_with_standard_csv(spark, tmp_path):
    csv_files.write_clean_csv(staged(spark, {}, {}), str(tmp_path))
    csv_files.write_clean_csv(staged(spark, {"province": 'a "b",\nc'}), str(tmp_path))
    (part_file,) = tmp_path.glob("*.csv")
    with part_file.open(newline="") as csv_file:
        (record,) = csv.DictReader(csv_file)
    assert tuple(record) == schemas.TRANSACTION_FIELDS
    assert (record["transaction_date"], record["province"]) == (
        "2023-01-15",
        'a "b",\nc',
    )


def test_read_clean_csv_accepts_crlf_line_endings(spark, tmp_path):
    lines = [HEADER, line(1), line(2, premium="7.5")]
    path = write_file(tmp_path / "clean.csv", *lines, line_end="\r\n")
    loaded_df = csv_files.read_clean_csv(spark, path)
    assert rows(loaded_df, "transaction_id", "payment_status") == [
        (1, "Paid"),
        (2, "Paid"),
    ]


@pytest.mark.parametrize(
    "lines",
    [
        [HEADER.replace("premium_amount", "premium"), line(1)],
        [HEADER.replace("customer_id,policy_id", "policy_id,customer_id"), line(1)],
        [HEADER, line("one")],
        [HEADER, line(1, day="2023-02-30")],
        [HEADER, line(1, day="2023")],
        [HEADER, line(1, premium='"1906,53"')],
        [HEADER, line(1, premium="1.005")],
        [HEADER, line(1) + ",extra"],
        [HEADER, "1,C1"],
    ],
)
@pytest.mark.parametrize("split_bytes", [None, 100])
def test_read_clean_csv_fails_on_schema_violations(spark, tmp_path, lines, split_bytes):
    path = write_file(tmp_path / "clean.csv", *lines)
    with split_size_settings(spark, split_bytes):
        extract_df = csv_files.read_clean_csv(spark, path)
    with pytest.raises(SPARK_FAILURES):
        extract_df.collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_clean_csv_splits_large_multiline_file_into_partitions(
    spark, tmp_path, line_end
):
    stray_quotes = ['5" wide', 'wide 5"', 'a"b']
    notes = ['"a\n""b""\n\nc"', "C1", *stray_quotes, f'"\n{line(0)}\n"', '"\nend"'] * 40
    notes += ['"' + "long\n" * 1500 + '"', "C2"]
    write_file(
        tmp_path / "large.csv", HEADER, *map(line, range(282), notes), line_end=line_end
    )
    write_file(tmp_path / "small.csv", HEADER, line(282))
    unsplit_rows = rows(csv_files.read_clean_csv(spark, str(tmp_path)))
    with split_size_settings(spark, 2000):
        split_df = csv_files.read_clean_csv(spark, str(tmp_path))
        assert len(set(rows(split_df.select(F.spark_partition_id())))) > 4
        assert rows(split_df) == unsplit_rows and len(unsplit_rows) == 283


def test_files_within_split_size_are_read_in_place(spark, tmp_path, tiny_splits):
    for number in range(3):
        write_file(tmp_path / f"{number}.csv", HEADER, *[line(number)] * 20)
    extract_df = csv_files.read_clean_csv(spark, str(tmp_path))
    assert rows(extract_df, "transaction_id") == [
        (number // 20,) for number in range(60)
    ]
    assert all(str(tmp_path) in path for path in extract_df.inputFiles())


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_written_part_files_are_read_without_splitting(spark, tmp_path, compression):
    extract_df = staged(spark, *[{"province": 'a "b",\nc'}] * 60).coalesce(1)
    with split_size_settings(spark, 2000):
        csv_files.write_clean_csv(extract_df, str(tmp_path), compression)
        loaded_df = csv_files.read_clean_csv(spark, str(tmp_path))
    assert rows(loaded_df) == rows(extract_df)
    suffix = ".csv.gz" if compression else ".csv"
    assert all(
        str(tmp_path) in path and path.endswith(suffix)
        for path in loaded_df.inputFiles()
    )


def test_failed_export_is_not_read_as_empty_extract(spark, tmp_path):
    extract_df = staged(spark, {}).coalesce(1)
    csv_files.write_clean_csv(extract_df, str(tmp_path))
    failing_df = extract_df.withColumn(
        "province", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(SPARK_FAILURES, match="stopped"):
        csv_files.write_clean_csv(failing_df, str(tmp_path))
    with pytest.raises(UnfinishedTableError):
        csv_files.read_clean_csv(spark, str(tmp_path))


def test_read_clean_csv_fails_on_uncommitted_part_files(spark, tmp_path):
    write_file(tmp_path / "part-0.csv", HEADER, line(1))
    write_file(tmp_path / "_temporary" / "part-1.csv", HEADER, line(2))
    with pytest.raises(UnfinishedTableError):
        csv_files.read_clean_csv(spark, str(tmp_path))


def test_read_raw_csv_preserves_file_order_across_splits(spark, tmp_path, tiny_splits):
    write_file(
        tmp_path / "1.csv", HEADER, *(line(1, f"C{number}") for number in range(300))
    )
    write_file(tmp_path / "2.csv", HEADER, line(1, "N/A"))
    raw_df, _ = csv_files.read_raw_csv(spark, str(tmp_path))
    customers = collect_in_order(raw_df.orderBy(*deliveries.LINE_ORDER), "customer_id")
    assert customers == [(f"C{number}",) for number in range(300)] + [(None,)]
    assert rows(
        cleaning.clean_transactions(raw_df, deliveries.LINE_ORDER), "customer_id"
    ) == [("C0",)]


def test_merges_multiline_records_and_rejects_only_truncated_lines(
    spark, tmp_path, any_size
):
    lines = [
        f"note,{HEADER}",
        ',1,"cut off',
        "," + line(2, '"C\n\n""2"",\r\n"'),
        '"two\nlines",' + line(3, '"C\n3"'),
        "," + line(4).replace("Paid", '"Pa'),
        "," + line(5),
        "," + line(6).replace("Paid", '"P'),
        "," + line(7),
    ]
    path = write_file(tmp_path / "raw.csv", *lines, line_end="\r\n")
    with split_size_settings(spark, 70):
        raw_df, rejected_df = csv_files.read_raw_csv(spark, path)
    assert rows(
        raw_df, "line_no", "transaction_id", "customer_id", "payment_status"
    ) == [
        (3, "2", 'C\n\n"2",\r\n', "Paid"),
        (7, "3", "C\n3", "Paid"),
        (11, "5", "C1", "Paid"),
        (13, "7", "C1", "Paid"),
    ]
    assert rows(rejected_df, "line_no", "reason") == [
        (n, "malformed_line") for n in (2, 10, 12)
    ]


def test_quoted_field_containing_record_like_line_is_not_split(spark, tmp_path):
    note = f"replaces\n{line(9)}\nas agreed"
    path = write_file(tmp_path / "raw.csv", HEADER, line(1, f'"{note}"'), line(2))
    raw_df, rejected_df = csv_files.read_raw_csv(spark, path)
    assert rows(raw_df, "transaction_id", "customer_id") == [("1", note), ("2", "C1")]
    assert rejected_df.isEmpty()


def test_two_truncated_lines_forming_valid_record_parse_as_multiline_field(
    spark, tmp_path
):
    lines = [line(4).replace("Paid", '"Pa'), line(5), line(6).replace("Paid", '"')]
    raw_df, rejected_df = csv_files.read_raw_csv(
        spark, write_file(tmp_path / "raw.csv", HEADER, *lines)
    )
    assert rows(raw_df, "transaction_id", "payment_status") == [
        ("4", "\n".join(lines).split('"')[1])
    ]
    assert rejected_df.isEmpty()


def test_read_raw_csv_matches_sequential_parser_on_malformed_input(
    spark, tmp_path, any_size
):
    bom = "\N{BYTE ORDER MARK}"
    other_fields = line("")
    ambiguous_quote_line = '"' + "," * 9
    fragments = [
        line(1),
        line(2, '"C\n2"'),
        line(3) + ",extra",
        '4,"cut',
        "5,C1",
        'a"b',
        "",
        "\r",
    ]
    fragments += [
        '"',
        '""',
        '","',
        ambiguous_quote_line,
        f'{bom}"6',
        f'7"{other_fields}\r',
        f'8{"," * 9}"',
    ]
    headers = [HEADER, f"{bom}{HEADER}\r", f'"two\nlines",{HEADER}', f'"{HEADER}']
    rng = random.Random(0)
    texts = [
        "\n".join([header, *rng.choices(fragments, k=60)]) for header in headers * 3
    ]
    texts.append("\n".join([HEADER, *[ambiguous_quote_line] * 9]))
    for number, text in enumerate(texts):
        write_file(tmp_path / f"{number:02}.csv", text)

    with split_size_settings(spark, 1500):
        raw_df, _ = csv_files.read_raw_csv(spark, str(tmp_path))
    numbered_df = deliveries.number_records(raw_df).orderBy(*deliveries.LINE_ORDER)
    assert collect_in_order(numbered_df, "record_no", *schemas.TRANSACTION_FIELDS) == [
        (number, *record)
        for text in texts
        for number, record in enumerate(plain_csv.read_records(text), start=1)
    ]
    assert len(plain_csv.read_records(texts[-1])) == 4


@pytest.mark.parametrize("split_bytes", [50, None])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_irregular_raw_lines_parse_regardless_of_split_size(
    spark, tmp_path, split_bytes, line_end
):
    lines = [
        "\N{BYTE ORDER MARK}" + HEADER,
        '1,"C,1"',
        "",
        line(2, " C\\2"),
        line(3, '"C""3"'),
    ]
    path = write_file(tmp_path / "raw.csv", *lines, line_end=line_end)
    with split_size_settings(spark, split_bytes):
        raw_df, _ = csv_files.read_raw_csv(spark, path)
    assert rows(raw_df, "transaction_id", "customer_id", "payment_status") == [
        ("1", "C,1", None),
        ("2", " C\\2", "Paid"),
        ("3", 'C"3', "Paid"),
    ]


def test_lines_are_numbered_across_splits(spark, tmp_path, tiny_splits):
    sizes = {"long.csv": 3000, "short.csv": 3, "shorter.csv": 2}
    for name, size in sizes.items():
        write_file(tmp_path / name, *map(str, range(1, size + 1)))
    lines = rows(text_lines.read_lines(spark, str(tmp_path)))
    assert [
        (path.rpartition("/")[2], line_no, text) for path, line_no, text in lines
    ] == [
        (name, number, str(number))
        for name, size in sizes.items()
        for number in range(1, size + 1)
    ]


def test_read_lines_combines_small_files_into_few_partitions(spark, tmp_path):
    num_files = 10 * spark.sparkContext.defaultParallelism
    for number in range(num_files):
        write_file(tmp_path / f"{number}.csv", "1", "2")
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        lines_df = text_lines.read_lines(spark, str(tmp_path))
    assert (
        rows(lines_df, "line_no", "line_text")
        == [(1, "1")] * num_files + [(2, "2")] * num_files
    )
    assert len(lines_df.inputFiles()) < num_files / 2


def test_subsequent_passes_do_not_reshuffle_all_lines(spark, tmp_path, as_if_large):
    path = write_file(tmp_path / "raw.csv", HEADER, line(1, '"C\n1"'), line(2))
    lines_df = text_lines.read_lines(spark, path)
    merged_df = line_breaks.merge_multiline_records(lines_df)
    assert "Join" not in get_physical_plan(lines_df) + get_physical_plan(merged_df)
    assert rows(merged_df, "line_no") == [(1,), (2,), (4,)]


def test_lines_are_rejected_without_being_split_into_fields(
    spark, tmp_path, as_if_large
):
    lines = [HEADER, line(1), line(2) + ",", line(3, '"C,3"'), line(4, '"C,4"') + ',""']
    _, rejected_df = csv_files.read_raw_csv(
        spark, write_file(tmp_path / "raw.csv", *lines)
    )
    assert "split(" not in get_physical_plan(rejected_df)
    assert rows(rejected_df, "line_no", "reason") == [
        (3, "too_many_fields"),
        (5, "too_many_fields"),
    ]


def test_files_and_lines_are_rejected_with_a_reason(spark, any_size):
    files = [
        ["", HEADER, line(1), "2,C2", HEADER, line(3) + ",", line(4, '"C4'), "\r"],
        [HEADER + ",province", line(5)],
        [line(6), HEADER],
    ]
    lines = [
        (file_id, line_no, text)
        for file_id, texts in enumerate(files)
        for line_no, text in enumerate(texts, start=1)
    ]
    records_df, rejected_df = deliveries.parse_lines(
        frame(spark, schemas.FEED_LINE, lines)
    )
    assert rows(records_df, "line_no", "transaction_id", "policy_id") == [
        (3, "1", "P1"),
        (4, "2", None),
        (5, "transaction_id", "policy_id"),
    ]
    assert rows(rejected_df, "file_id", "line_no", "reason") == [
        (0, 6, "too_many_fields"),
        (0, 7, "malformed_line"),
        (1, 1, "header_repeats_field"),
        (1, 2, "header_repeats_field"),
        (2, 1, "header_lacks_field"),
        (2, 2, "header_lacks_field"),
    ]


def test_clean_deliveries_combines_files_with_different_layouts(spark, tmp_path):
    def reverse_and_quote(text):
        return ",".join(f'"{field}"' for field in reversed(text.split(",")))

    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    write_file(
        inbox / "a.csv",
        "\N{BYTE ORDER MARK}" + HEADER,
        line(1, "first"),
        line_end="\r\n",
    )
    write_file(
        inbox / "b.csv", *map(reverse_and_quote, [HEADER, line(1, "again"), line(2)])
    )
    write_file(inbox / "c.csv", HEADER.replace(",", ";"))
    for _ in range(2):
        cleaned = feed.clean_deliveries(spark, str(inbox), output_dir)

    raw_report_df, clean_report_df = cleaned.reports.values()
    assert rows(cleaned.extract, "transaction_id", "customer_id") == [
        (1, "first"),
        (2, "C1"),
    ]
    assert rows(raw_report_df, "rows_received", "duplicate_transaction_ids") == [(3, 1)]
    assert rows(clean_report_df) == [(2, 0, 0, 0)]
    assert spark.read.parquet(f"{output_dir}/rejected_lines").count() == 1
