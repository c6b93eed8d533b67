"""Small synthetic input tables with dirty data and key skew (a third of the rows share one key).

The text is deliberately corrupted for the tests.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from duebook.schemas import TRANSACTION_FIELDS
from duebook.sources import tables
from tests.helpers import make_arrow_table

LONG_NOTE = 'see "memo", page 2\r\n' * 300 + "end"
LARGEST_AMOUNT = "9999999999999999.99"

CATEGORIES = {
    "province": [
        "Northmark",
        "Val-Doréne",
        "northmark",
        "Ｚone",
        "𝒜rea",
        "NA",
        "",
        None,
        LONG_NOTE,
    ],
    "product_type": ["Life", "Life", "Annuity", 'Annuity "Plus"', "", None],
    "policy_status": [
        "Active",
        "Active",
        "Active",
        "Lapsed",
        "Pending",
        "lapsed",
        "",
        None,
    ],
    "payment_frequency": ["Monthly", "Monthly", "Quarterly", "Semi-Annual", None],
    "payment_status": ["Paid"] * 2 + ["Overdue"] * 3 + ["Pending", " Paid", "", None],
}
AMOUNTS = ["100.00"] * 8 + [
    "0.00",
    "0.05",
    "0.10",
    "0.35",
    "9.99",
    "1000.00",
    "1000.01",
    "-7.25",
]

RAW_FAULTS = {
    "transaction_id": [None, "", "N/A", " 7 ", "+7", "007", "7.0", "TX-7", "9" * 19],
    "customer_id": [None, "", "null", " C1", "c1", "  "],
    "policy_id": [None, "<NA>", "P1 "],
    "transaction_date": [
        None,
        "nan",
        "2023-02-30",
        "2023",
        "01/02/2023",
        "2023-01-05T23:59:59.999999999",
        "2023-01-05T24:00:00.000000000",
        "0001-01-01",
    ],
    "premium_amount": [
        None,
        "-NaN",
        "-0.004",
        "-0.0",
        " 8.345 ",
        "1.2e3",
        "1,000",
        "inf",
        "1e16",
    ],
    "province": ["\tl'anse ", "   ", " N/A ", "PAYÉ 12x"],
}


def write_input_tables(data_dir: Path, records: dict[tables.InputTable, list]) -> str:
    """Write every input table; those without records are empty."""
    for table in tables.INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table.schema, records.get(table, [])),
            table.path(str(data_dir)),
        )
    return str(data_dir)


def make_edge_case_records(seed: int = 0) -> dict[tables.InputTable, list]:
    rng = random.Random(seed)
    transactions = _make_transactions(rng, 450)
    days = sorted({record["transaction_date"] for record in transactions})[:-3]
    policy_columns = tables.POLICIES.schema.names
    customers = {(r["customer_id"], r["province"]): None for r in transactions[::5]}
    policies = {
        tuple(r[name] for name in policy_columns): None for r in transactions[::5]
    }
    return {
        tables.RAW_FEED: _with_resent_file(_make_raw_feed(rng, transactions)),
        tables.FEED_LINES: _make_feed_lines(rng, _make_raw_feed(rng, transactions)),
        tables.STAGED: transactions,
        tables.FACTS: _make_facts(rng, transactions),
        tables.CUSTOMERS: list(customers),
        tables.POLICIES: list(policies),
        tables.DATES: [_make_date_record(day) for day in days],
    }


def _make_date_record(day: date) -> tuple:
    """Build a date dimension row; the 10th of each month gets a year no transaction date has."""
    year = 2010 if day.day == 10 else day.year
    return day, year, day.month, (day.month + 2) // 3, day.day


def _make_transactions(rng: random.Random, count: int) -> list[dict]:
    """Generate transactions whose fields usually carry forward within a policy, creating runs."""
    transaction_keys = []
    for transaction_id in rng.sample(range(-50, 2000), count):
        is_hot_key = rng.random() < 1 / 3
        day = date(2022, 1, 1) + timedelta(rng.randrange(730))
        if is_hot_key and rng.random() < 0.6:
            day = date(2023, 7, 1)
        transaction_keys.append(
            (day, transaction_id, 0 if is_hot_key else rng.randrange(1, 30))
        )
    transaction_keys += [
        (date(1970, 1, 1), -(2**63), 31),
        (date(2024, 2, 29), 2**63 - 1, 31),
    ]

    latest_by_policy, records = {}, []
    for day, transaction_id, policy in sorted(transaction_keys):
        choices = {
            **CATEGORIES,
            "premium_amount": AMOUNTS,
            "customer_id": [f"C{policy}"] * 3 + [f"C{policy + 1}", f" c{policy}"],
        }
        carried_forward = {
            name: value
            for name, value in latest_by_policy.get(policy, {}).items()
            if rng.random() < 0.8
        }
        latest_by_policy[policy] = {
            name: rng.choice(values) for name, values in choices.items()
        } | carried_forward
        policy_id = f"P{policy}" if policy != 9 else ""
        id_fields = {"transaction_id": transaction_id, "policy_id": policy_id}
        records.append(
            {**id_fields, "transaction_date": day, **latest_by_policy[policy]}
        )
    rng.shuffle(records)
    records[0]["premium_amount"] = LARGEST_AMOUNT
    return records


def _make_facts(rng: random.Random, transactions: list[dict]) -> list[dict]:
    facts = []
    for record in transactions[:300]:
        fact = {**record, "date_key": record["transaction_date"]}
        if rng.random() < 0.3:
            fact[rng.choice(tables.FACTS.schema.names)] = None
        if rng.random() < 0.1:
            fact["transaction_id"] = rng.randrange(1990, 2010)
        facts.append(fact)
    return facts + [{**facts[5], "payment_status": "Overdue"}] * 150


def _make_raw_feed(rng: random.Random, transactions: list[dict]) -> list[dict]:
    records = []
    for feed_seq, transaction in zip(
        rng.sample(range(5000), len(transactions)), transactions
    ):
        record = {
            name: None if value is None else str(value)
            for name, value in transaction.items()
        }
        record["transaction_id"] = (
            "7" if rng.random() < 1 / 3 else str(rng.randrange(400))
        )
        for name, dirty_values in RAW_FAULTS.items():
            if rng.random() < 0.1:
                record[name] = rng.choice(dirty_values)
        received_at = datetime(2023, 6, 30, tzinfo=timezone.utc) + timedelta(
            minutes=feed_seq
        )
        ingest_metadata = {
            "source_file": f"office-{feed_seq // 100}.csv",
            "received_at": received_at,
        }
        records.append({"feed_seq": feed_seq, **ingest_metadata, **record})
    return records


def _with_resent_file(records: list[dict]) -> list[dict]:
    original = [
        record
        for record in records
        if record["source_file"] == records[0]["source_file"]
    ]
    return records + [
        {**record, "feed_seq": 10_000 - record["feed_seq"], "source_file": "again.csv"}
        for record in original
    ]


def _make_feed_lines(rng: random.Random, records: list[dict]) -> list[tuple]:
    fields = list(TRANSACTION_FIELDS)
    headers = [
        fields,
        fields[::-1],
        ["note", *fields, "note"],
        [*fields, "province"],
        [*fields[1:], "id"],
        fields,
    ]

    def to_csv_line(values: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ")

    files = [["\N{BYTE ORDER MARK}" + to_csv_line(header) + "\r"] for header in headers]
    files[-1] = ["", "\r", to_csv_line(fields, csv.QUOTE_ALL)]
    for record in records:
        file_id = 0 if rng.random() < 1 / 3 else rng.randrange(len(headers))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = to_csv_line(
            [record.get(name, "x") for name in headers[file_id]], quoting
        )
        corrupted_lines = [
            "",
            text + ",extra",
            text[:-9],
            'a"' + text,
            files[file_id][0],
            text + "\r",
        ]
        files[file_id].append(
            rng.choice(corrupted_lines) if rng.random() < 0.2 else text
        )
    files += [
        [to_csv_line(fields)],
        ['"' + to_csv_line(fields), "1,C1"],
        [to_csv_line(fields).replace(",", ";")],
    ]
    return [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
