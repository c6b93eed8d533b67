"""Lenient parsers for raw feed strings: unparseable values become null.

Spark's casts accept more than the feed's formats do (``2024`` as a date, ``7.0`` as an integer
outside ANSI mode), so each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.schemas import MONEY

# Null markers written by spreadsheets and export tools. The entire value must match exactly.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

OK = "ok"
MISSING = "missing"
INVALID = "invalid"
NEGATIVE = "negative"

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{9}"
_DATE = rf"\A{_DAY}(?:{_TIME})?\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *+{_MANTISSA} *+\z"
_SCIENTIFIC_NUMBER = rf"\A *+{_MANTISSA}[eE][+-]?[0-9]++ *+\z"
_NEGATIVE_NUMBER = r"\A *+-[0.]*+[1-9]"


def is_missing(text: Column) -> Column:
    """Whether the value is null, empty or one of ``MISSING_MARKERS``."""
    return text.isNull() | text.isin("", *MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace missing values with null."""
    return F.when(~is_missing(text), text)


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer; a sign, leading zeros and surrounding spaces are allowed."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_date(text: Column) -> Column:
    """Parse a date from ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss.SSSSSSSSS``.

    The date substring is cast directly, without an intermediate timestamp, to avoid time zone shifts.
    """
    return F.when(text.rlike(_DATE), F.substring(text, 1, 10).try_cast("date"))


def format_date(date: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``. Unlike ``date_format``, the cast is time zone independent."""
    return date.cast("string")


def parse_amount(text: Column) -> Column:
    """Parse a decimal amount, rounded half up to cents; null if it overflows the money type."""
    amount = text.try_cast(MONEY)
    # Range-check extreme exponents as doubles: expanding 1e-999999999 would stall the task.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 0.001, F.lit(0).cast(MONEY)).when(
        magnitude < 1e17, amount
    )
    return F.when(text.rlike(_PLAIN_NUMBER), amount).when(
        text.rlike(_SCIENTIFIC_NUMBER), scientific
    )


def is_negative(text: Column) -> Column:
    """Whether a numeric string is negative before rounding: true for -0.004, false for -0.0."""
    return text.contains("-") & text.rlike(_NEGATIVE_NUMBER)


def parse_premium(text: Column) -> Column:
    """Parse a non-negative amount; null for any other input."""
    return F.when(~is_negative(text), parse_amount(text))


def date_parse_status(text: Column) -> Column:
    """Return the parse status of a date: ``ok``, ``missing`` or ``invalid``."""
    return (
        F.when(parse_date(text).isNotNull(), OK)
        .when(is_missing(text), MISSING)
        .otherwise(INVALID)
    )


def premium_outcome(text: Column) -> Column:
    """Return the parse status of a premium: ``ok``, ``missing``, ``invalid`` or ``negative``."""
    return (
        F.when(parse_premium(text).isNotNull(), OK)
        .when(is_missing(text), MISSING)
        .when(parse_amount(text).isNull(), INVALID)
        .otherwise(NEGATIVE)
    )
