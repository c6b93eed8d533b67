"""Sequential reference parser for a single raw CSV file, used to verify the parallel reader."""

import re

from duebook.functions.parsing import MISSING_MARKERS
from duebook.schemas import TRANSACTION_FIELDS

FIELD_PATTERN = r'"[^"]*(?:""[^"]*)*"|[^",\n]*?'
RECORD_PATTERN = re.compile(rf"((?:(?:{FIELD_PATTERN}),)*(?:{FIELD_PATTERN}))\r?\n")


def read_records(text: str) -> list[tuple]:
    """Return the ten transaction fields of each accepted record, in file order."""
    records = _parse_records(text + "\n")
    header = next(records, None) or []
    if any(header.count(name) != 1 for name in TRANSACTION_FIELDS):
        return []
    accepted = (
        dict(zip(header, fields))
        for fields in records
        if fields and len(fields) <= len(header)
    )
    return [
        tuple(_none_if_missing(row.get(name)) for name in TRANSACTION_FIELDS)
        for row in accepted
    ]


def _parse_records(text: str):
    """Yield the fields of each record, or None for a malformed line."""
    position, num_columns = 0, None
    while position < len(text):
        position += text.startswith("\N{BYTE ORDER MARK}", position)
        match = RECORD_PATTERN.match(text, position)
        fields = match and [
            _unquote(field)
            for field in re.findall(f"({FIELD_PATTERN}),", match[1] + ",")
        ]
        if not match or ("\n" in match[1] and num_columns not in (None, len(fields))):
            position = text.index("\n", position) + 1
            yield None
            continue
        position = match.end()
        if match[1]:
            num_columns = num_columns or len(fields)
            yield fields


def _unquote(field: str) -> str:
    return field[1:-1].replace('""', '"') if field.startswith('"') else field


def _none_if_missing(value: str | None) -> str | None:
    return None if value in ("", *MISSING_MARKERS) else value
