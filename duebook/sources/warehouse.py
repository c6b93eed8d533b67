"""The warehouse: Parquet tables under one root folder, registered in Spark's catalog.

Each table's versions alternate between two slots, the folders ``a`` and ``b``. A new version is
written in full to the inactive slot while readers use the live one, so a failed or interrupted
write has no effect and publishing moves no data. Marker files in ``state`` track write progress:

* ``<table>.a`` and ``<table>.b`` record each slot's last committed version. The higher one is live.
* ``<table>.pending`` is set while fully staged month partitions are being moved into the live
  folder. The table is unreadable during the move. A job that finds it set completes the move.

Only one job may write at a time.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from duebook import schemas
from duebook.operators.star import StarSchema
from duebook.session import run_concurrently
from duebook.sources import files

log = logging.getLogger(__name__)

LAYERS = ("staging", "dw", "mart")
_VERSION_SLOTS = ("a", "b")

MONTH_COLUMN = "billing_month"
NO_MONTH = 0
_FACT_MONTH_SQL = "year(date_key) * 100 + month(date_key)"
_MART_MONTH_SQL = "`year` * 100 + `month`"


@dataclass(frozen=True)
class Table:
    """A table of the warehouse. One with a ``month_sql`` can be stored month by month.

    A ``bulky`` one has a row per transaction and is compressed with Zstandard. The others keep the
    session's codec, because the size of their files decides whether they are broadcast.
    """

    layer: str
    name: str
    schema: StructType
    month_sql: str | None = None
    bulky: bool = False

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def month(self) -> Column:
        """Return a row's month partition value as yyyymm."""
        return F.coalesce(F.expr(self.month_sql).cast("int"), F.lit(NO_MONTH))


STAGING = Table("staging", "transactions", schemas.TRANSACTION, bulky=True)
DIM_CUSTOMER = Table("dw", "dim_customer", schemas.CUSTOMER)
DIM_POLICY = Table("dw", "dim_policy", schemas.POLICY)
DIM_DATE = Table("dw", "dim_date", schemas.DATE)
FACT_TRANSACTION = Table(
    "dw", "fact_transaction", schemas.FACT, _FACT_MONTH_SQL, bulky=True
)
POLICY_HISTORY = Table("dw", "policy_history", schemas.POLICY_VERSION)
PAYMENT_MART = Table(
    "mart", "operations_payment_mart", schemas.MART, _MART_MONTH_SQL, bulky=True
)
CURRENT_STATE_MART = Table(
    "mart", "current_state_mart", schemas.MART, _MART_MONTH_SQL, bulky=True
)

CORE_TABLES = (
    STAGING,
    DIM_CUSTOMER,
    DIM_POLICY,
    DIM_DATE,
    FACT_TRANSACTION,
    PAYMENT_MART,
)
TABLES = (*CORE_TABLES, POLICY_HISTORY, CURRENT_STATE_MART)


class UnfinishedTableError(RuntimeError):
    """Raised when a table was never written or its write was interrupted."""


@dataclass(frozen=True)
class Warehouse:
    """Reads, writes and registers the tables under ``root``.

    Attributes:
        prefix: prepended to catalog namespace names to isolate warehouses from each other.
        by_month: partition dated tables by month. Required by the incremental jobs.
        build_id: identifies one build of one input, such as a scheduler's run id. Tables already
            committed under this id are skipped, so a restarted build resumes.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    by_month: bool = False
    build_id: str | None = None

    def namespaces(self) -> dict[str, str]:
        """Return the quoted catalog namespace of each layer."""
        return {layer: f"`{self.prefix}{layer}`" for layer in LAYERS}

    def catalog_name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.namespaces()[table.layer]}.{table.name}"

    def path(self, table: Table) -> str:
        """Return the path of the table's live version."""
        return self._version_path(table, self._live(table).get("version", 0))

    def create_layers(self) -> None:
        """Create the staging, dw and mart namespaces if they do not exist.

        Each has a separate location, so dropping a namespace never deletes table data.
        """
        for layer, namespace in self.namespaces().items():
            location = _sql_string_literal(self._folder(f"namespaces/{layer}"))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {location}"
            )

    def register(self) -> None:
        """Register all committed tables in the catalog of a session that did not build them."""
        self.create_layers()
        for table in filter(self.is_finished, TABLES):
            self._announce(table)

    def is_finished(self, table: Table) -> bool:
        """Return whether the table has a committed version and no pending partition move."""
        return bool(self._live(table)) and not self._state(table, "pending")

    def is_by_month(self, table: Table) -> bool:
        """Whether the table was stored month by month."""
        return self._live(table).get("by_month", False)

    def laid_out_like(self, table: Table) -> "Warehouse":
        """The same warehouse, storing dated tables month by month if this table is stored so."""
        return replace(self, by_month=self.is_by_month(table))

    def read(self, table: Table, months: Sequence[int] | None = None) -> DataFrame:
        """A finished table, or only some months of one that is stored month by month."""
        self._require(table, by_month=months is not None)
        partitioning = (
            [StructField(MONTH_COLUMN, IntegerType())]
            if self.is_by_month(table)
            else []
        )
        schema = StructType([*table.schema, *partitioning])
        df = self.spark.read.schema(schema).parquet(self.path(table))
        if months is not None:
            df = df.where(F.col(MONTH_COLUMN).isin(*months))
        return df.drop(MONTH_COLUMN)

    def star(self) -> StarSchema:
        """Read the fact table and its dimensions."""
        return StarSchema(
            *map(self.read, (FACT_TRANSACTION, DIM_CUSTOMER, DIM_POLICY, DIM_DATE))
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. The old version stays live until the commit."""
        self.recover(table)
        metadata = {
            "build_id": self.build_id,
            "by_month": self.by_month and bool(table.month_sql),
        }
        if self.build_id and metadata.items() <= self._live(table).items():
            log.info("keeping %s, which build %s has finished", table, self.build_id)
        else:
            self._publish(table, df, metadata)
        return self.read(table)

    def rewrite(
        self, table: Table, df: DataFrame, months: Sequence[int] | None = None
    ) -> None:
        """Overwrite a table, or only the ``months`` that ``df`` covers, keeping its partitioning.

        ``df`` may read from the same table. Data is written once, and an interruption loses none.
        """
        self.recover(table)
        self._require(table, by_month=months is not None)
        if months is None:
            self._publish(table, df, self._live(table))
            return
        log.info("replacing months %s of %s", months, table)
        self._writer(table, df, by_month=True).save(self._pending_path(table))
        self._set_state(table, "pending", {"months": months, "emptied": False})
        self.recover(table)

    def recover(self, table: Table) -> None:
        """Complete any pending partition move and sync the catalog with the live version."""
        if pending := self._state(table, "pending"):
            log.info("moving the new months of %s into place", table)
            if not pending["emptied"]:
                self._empty(table, pending["months"])
                self._set_state(table, "pending", pending | {"emptied": True})
            pattern = f"{MONTH_COLUMN}=*/*.parquet"
            files.move_matching(
                self.spark, self._pending_path(table), pattern, self.path(table)
            )
        if self._live(table):
            self._announce(table)
        if pending:
            self._set_state(table, "pending", {})

    def _publish(self, table: Table, df: DataFrame, metadata: dict) -> None:
        version = self._live(table).get("version", -1) + 1
        log.info("writing version %d of %s", version, table)
        self._writer(table, df, metadata["by_month"]).save(
            self._version_path(table, version)
        )
        self._set_state(
            table, _slot_for_version(version), metadata | {"version": version}
        )
        self.recover(table)

    def _empty(self, table: Table, months: Sequence[int]) -> None:
        """Truncate the given month partitions by overwriting them with an empty DataFrame."""
        empty_df = self.spark.createDataFrame([], table.schema).limit(0)
        folders = (f"{self.path(table)}/{MONTH_COLUMN}={month}" for month in months)
        writes = [
            partial(self._writer(table, empty_df, False).save, path) for path in folders
        ]
        run_concurrently(self.spark, writes)

    def _announce(self, table: Table) -> None:
        """Register the live version as an external table, so the catalog never owns the files."""
        sql, catalog = self.spark.sql, self.spark.catalog
        name = self.catalog_name(table)
        path = self.path(table)
        by_month = self.is_by_month(table)
        partitioning = f"PARTITIONED BY ({MONTH_COLUMN} INT)" if by_month else ""
        location = f"LOCATION {_sql_string_literal(path)}"
        definition = (
            f"{name} ({table.schema.toDDL()}) USING parquet {partitioning} {location}"
        )
        entry = self._catalog_entry(name)
        if not entry:
            self.create_layers()
            sql(f"CREATE TABLE {definition}")
        elif entry["location"] == path:
            catalog.refreshTable(name)
        elif by_month or entry.get("partition_columns"):
            # The catalog stores a location per partition, which SET LOCATION would not update.
            sql(f"DROP TABLE {name}")
            sql(f"CREATE TABLE {definition}")
        else:
            sql(f"ALTER TABLE {name} SET {location}")
        if by_month:
            catalog.recoverPartitions(name)

    def _catalog_entry(self, name: str) -> dict:
        if not self.spark.catalog.tableExists(name):
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )

    def _require(self, table: Table, by_month: bool) -> None:
        if not self.is_finished(table):
            raise UnfinishedTableError(
                f"{table} is unfinished in {self.root}; run its job again"
            )
        if by_month and not self.is_by_month(table):
            raise ValueError(
                f"{table} is not stored month by month; build it with by_month=True"
            )

    def _folder(self, name: str) -> str:
        return f"{files.qualify_path(self.spark, self.root)}/{name}"

    def _pending_path(self, table: Table) -> str:
        return self._folder(f"pending/{table}")

    def _version_path(self, table: Table, version: int) -> str:
        return self._folder(f"{table.layer}/{table.name}/{_slot_for_version(version)}")

    def _writer(self, table: Table, df: DataFrame, by_month: bool) -> DataFrameWriter:
        df = df.select(*table.schema.names)
        writer = df.write
        if by_month:
            # Rebalance to avoid writing one file per task per month. Skewed months are split.
            rebalanced = df.withColumn(MONTH_COLUMN, table.month()).hint(
                "rebalance", MONTH_COLUMN
            )
            writer = rebalanced.write.partitionBy(MONTH_COLUMN)
        if table.bulky:
            writer = writer.option("compression", "zstd")
        return (
            writer.format("parquet")
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )

    def _live(self, table: Table) -> dict:
        """Return the live ``version``, ``build_id`` and ``by_month``, or ``{}`` if unpublished."""
        slot_states = (self._state(table, slot) for slot in _VERSION_SLOTS)
        return max(slot_states, key=lambda state: state.get("version", -1))

    def _state(self, table: Table, suffix: str) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self.root}/state/{table}.{suffix}") or "{}"
        )

    def _set_state(self, table: Table, suffix: str, state: dict) -> None:
        if state != self._state(table, suffix):
            files.write_text(
                self.spark, f"{self.root}/state/{table}.{suffix}", json.dumps(state)
            )


def _slot_for_version(version: int) -> str:
    return _VERSION_SLOTS[version % len(_VERSION_SLOTS)]


def _sql_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
