"""Input tables, each stored in the data folder as a Parquet file or folder ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook import schemas
from duebook.operators.star import StarSchema


@dataclass(frozen=True)
class InputTable:
    """An input table that is read with an explicit schema to avoid schema inference."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def version(self, spark: SparkSession, data_dir: str) -> str:
        """Return a fingerprint that changes when any file changes. Only file metadata is read."""
        listing = spark.read.format("binaryFile").load(self.path(data_dir))
        (digest,) = listing.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{self.name}-{digest}"


RAW_FEED = InputTable("raw_transactions", schemas.RAW_FEED)
FEED_LINES = InputTable("feed_lines", schemas.FEED_LINE)
STAGED = InputTable("staged_transactions", schemas.TRANSACTION)
FACTS = InputTable("fact_transaction", schemas.FACT)
CUSTOMERS = InputTable("dim_customer", schemas.CUSTOMER)
POLICIES = InputTable("dim_policy", schemas.POLICY)
DATES = InputTable("dim_date", schemas.DATE)

INPUT_TABLES = (RAW_FEED, FEED_LINES, STAGED, FACTS, CUSTOMERS, POLICIES, DATES)


def read_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the fact table and its three dimensions."""
    tables = (FACTS, CUSTOMERS, POLICIES, DATES)
    return StarSchema(*(table.read(spark, data_dir) for table in tables))
