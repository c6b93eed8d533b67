"""CSV I/O: read raw deliveries, and read and write the clean extract that feeds the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from duebook import schemas
from duebook.operators.deliveries import parse_lines
from duebook.operators.line_breaks import merge_multiline_records
from duebook.sources import files
from duebook.sources.sizes import estimated_bytes, split_bytes
from duebook.sources.text_lines import split_on_record_boundaries, read_lines
from duebook.sources.warehouse import UnfinishedTableError

# Byte budget per record, so each part file fits in one input split and needs no splitting on read.
RECORD_BYTES = 128

_CLEAN_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
}
_MONEY_PATTERN = r"\A[+-]?[0-9]{1,16}(?:\.[0-9]{1,2}0*)?\z"


def read_raw_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read raw CSV files and return the parsed records and the rejected lines with their reasons.

    Columns are matched by name, and quoted fields may contain line breaks. Every non-empty,
    non-header line ends up in one of the two DataFrames, regardless of file and split sizes.
    Sort by ``deliveries.LINE_ORDER`` to order records by file name, then by position in the file.
    """
    return parse_lines(merge_multiline_records(read_lines(spark, path)))


def write_clean_csv(
    transactions: DataFrame, path: str, compression: str | None = None
) -> None:
    """Overwrite the clean extract at ``path`` with CSV part files, each with a header."""
    write_csv(transactions.select(*schemas.TRANSACTION_FIELDS), path, compression)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` in the clean extract's CSV dialect, preserving text as is.

    Args:
        compression: a codec such as ``gzip``. ``read_clean_csv`` infers it from the file extension.
    """
    records_per_file = split_bytes(df.sparkSession) // RECORD_BYTES + 1
    (
        df.write.mode("overwrite")
        .options(
            **_CLEAN_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .options(lineSep="\n", emptyValue="", maxRecordsPerFile=records_per_file)
        .csv(path, compression=compression)
    )


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean extract with the transaction schema.

    Empty strings become null. A mismatched header or an invalid value fails the read.

    Output from an interrupted cleaning job is rejected, since it would otherwise look like a
    complete extract with fewer rows. A valid empty extract still has a header-only file.

    Spark reads each multiline CSV file in a single task, so files larger than one input split are
    first split on record boundaries. The resulting parts are read with the same parser.
    """
    # Spark's own decimal parser would drop commas and extra digits, reading 1906,53 as 190653.00.
    schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name == "premium_amount"
                else field
            )
            for field in schemas.TRANSACTION
        ]
    )
    raw_amount = F.col("premium_amount")
    error = F.raise_error(
        F.concat(F.lit("premium_amount is not an amount of money: "), raw_amount)
    )
    amount = F.when(~raw_amount.rlike(_MONEY_PATTERN), error).otherwise(
        raw_amount.cast(schemas.MONEY)
    )
    reader = (
        spark.read.schema(schema)
        .options(
            **_CLEAN_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        .option("enableDateTimeParsingFallback", False)
    )
    extract = reader.csv(path)
    if files.has_uncommitted_write(spark, path) or not extract.inputFiles():
        raise UnfinishedTableError(
            f"the extract {path} is unfinished; run its job again"
        )

    if estimated_bytes(extract) > split_bytes(spark):
        # Spark pushes file size filters down to the file listing, so only one branch reads a file.
        is_large = F.col("_metadata.file_size") > split_bytes(spark)
        parts = reader.csv(
            split_on_record_boundaries(spark, path, is_large), recursiveFileLookup=True
        )
        extract = extract.where(~is_large).unionByName(parts)
    return extract.withColumn("premium_amount", amount)
