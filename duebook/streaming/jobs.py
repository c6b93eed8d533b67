"""Streaming jobs whose output is independent of batch boundaries, arrival order and restarts.

Late data is never dropped, so there are no watermarks and state is kept on disk in RocksDB. State
is held by aggregations, whose partial aggregation before the shuffle limits skew from hot keys.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from duebook.functions.dates import calendar_parts
from duebook.functions.payments import (
    is_lapsed,
    is_overdue,
    payment_priority,
    sum_premium_where,
)
from duebook.functions.rounding import round_half_up
from duebook.operators import arrears, cleaning, feed_profile, reports
from duebook.operators.skew import join_lookup
from duebook.schemas import (
    BILLING_ORDER,
    DETAIL_FIELDS,
    TRANSACTION,
    TRANSACTION_FIELDS,
)
from duebook.sources import files
from duebook.sources.scratch import materialize
from duebook.sources.sizes import is_small, with_reliable_size_estimate
from duebook.streaming.sinks import AppendTable, UpsertTable

# Defaults applied when a query starts, unless already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The row count only feeds a progress metric, and tracking it costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()

# A stream cannot be sampled for hot keys, so a join too large to broadcast salts every key.
STREAM_JOIN_SLICES = 16

_CLEAN_ROWS, _DISPLACEMENTS = 0, 1


@dataclass(frozen=True)
class StreamJob:
    """A change stream, its sink table, and the functions that write and read that table."""

    changes: DataFrame
    table: AppendTable
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering a micro-batch every ``interval``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _state_settings(self.changes.sparkSession):
            return (
                self.changes.writeStream.outputMode("update")
                .option("checkpointLocation", self.table.checkpoint)
                .trigger(**trigger)
                .foreachBatch(self.write_batch)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the output table."""
        self.start().awaitTermination()
        return self.read()


def clean_feed(raw: DataFrame, path: str) -> StreamJob:
    """Maintain a table of clean transactions that matches a batch run over all data received.

    The state holds only the lowest ``feed_seq`` seen per transaction id, not full records. A record
    is written only if it has that sequence number and is valid. A late record with a lower sequence
    number supersedes the one that arrived first, even if the late record is invalid. Supersede
    markers are stored separately from the clean rows and applied by ``read_clean_feed``.
    """
    spark = raw.sparkSession
    records = cleaning.coerce_id(raw).select("feed_seq", *TRANSACTION_FIELDS)
    min_seq_by_id = (
        _with_batch_time(records)
        .groupBy("transaction_id")
        .agg(F.min("feed_seq").alias("feed_seq"), (~_is_new()).alias("displaces"))
    )
    changes = records.unionByName(min_seq_by_id, allowMissingColumns=True)
    table = _clean_feed_table(spark, path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(
            _build_clean_and_superseded_rows(_select_first_records(batch)), batch_id
        )

    return StreamJob(changes, table, write_batch, lambda: read_clean_feed(spark, path))


def read_clean_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the transactions that ``clean_feed`` wrote to ``path``, whether or not it is running."""
    clean, superseding = _clean_feed_table(spark, path).read_apart(
        _CLEAN_ROWS, _DISPLACEMENTS
    )
    earliest = superseding.groupBy("transaction_id").agg(
        F.min("feed_seq").alias("earliest")
    )
    return (
        join_lookup(
            clean, with_reliable_size_estimate(earliest, "displacing"), "transaction_id"
        )
        .where(F.col("feed_seq") == F.coalesce("earliest", "feed_seq"))
        .select(*TRANSACTION_FIELDS)
    )


def feed_quality(raw: DataFrame, path: str) -> StreamJob:
    """Maintain the feed's volume and data quality metrics per delivery day."""
    return _build_upsert_job(
        feed_profile.daily_feed_quality(raw), path, ["received_day"]
    )


def monthly_payment_status(staged: DataFrame, path: str) -> StreamJob:
    """Maintain transaction counts and premium totals per month and payment status.

    Late rows update the month they belong to.
    """
    keys = ["year", "month", "payment_status"]
    report = (
        staged.withColumns(calendar_parts(F.col("transaction_date")))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("transaction_count"),
            round_half_up(F.sum("premium_amount"), reports.DECIMAL_PLACES).alias(
                "total_premium"
            ),
        )
    )
    return _build_upsert_job(report, path, keys)


def policy_state(staged: DataFrame, path: str) -> StreamJob:
    """Maintain each policy's latest transaction, collection priority and running totals."""
    latest = F.struct(*BILLING_ORDER, "customer_id", "policy_status", "payment_status")
    state = (
        staged.groupBy("policy_id")
        .agg(
            F.max(latest).alias("latest"),
            F.count("*").alias("transaction_count"),
            sum_premium_where(is_overdue()).alias("overdue_amount"),
        )
        .select("*", "latest.*")
        .select(
            "policy_id",
            F.col("transaction_id").alias("last_transaction_id"),
            F.col("transaction_date").alias("last_transaction_date"),
            "customer_id",
            "policy_status",
            "payment_status",
            payment_priority().alias("payment_priority"),
            "transaction_count",
            "overdue_amount",
        )
    )
    return _build_upsert_job(state, path, ["policy_id"])


def high_priority_alerts(facts: DataFrame, policies: DataFrame, path: str) -> StreamJob:
    """Emit one alert for each distinct overdue fact whose policy has a lapsed version.

    The job snapshots the lapsed policies, so the dimension can be rebuilt while it runs.
    Only facts that trigger an alert are kept in state.
    """
    lapsed = materialize(
        policies.where(is_lapsed()).select("policy_id").distinct(), "lapsed"
    )
    overdue = facts.where(is_overdue()).drop("payment_status")
    # Deduplicate by aggregation: `dropDuplicates` would shuffle every copy of a fact to one task.
    new_alerts = (
        _with_batch_time(_filter_by_keys(overdue, lapsed))
        .groupBy(*overdue.columns)
        .agg(_is_new().alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
    table = AppendTable(facts.sparkSession, path, new_alerts.schema)
    return StreamJob(new_alerts, table, table.write_batch, table.read)


def overdue_cases(
    staged: DataFrame, path: str, gap_days: int = arrears.CASE_GAP_DAYS
) -> StreamJob:
    """Maintain each customer's collection cases: overdue payments at most ``gap_days`` apart.

    The output table also serves as the job's state. Each batch is merged with its customers'
    existing cases and upserted, so a late payment that bridges two cases merges them into one.
    Cases are bucketed by a hash of the customer id, and a batch reads only the affected buckets.
    """
    spark = staged.sparkSession
    schema = arrears.overdue_spans(staged).schema
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(_bucket_count(spark, path)))
    table = UpsertTable(spark, path, schema, ["customer_id"], section=bucket)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spans = arrears.overdue_spans(batch, gap_days)
        with _cached(spans):
            existing = table.read_matching(spans)
            table.write_batch(
                arrears.merge_cases(spans.unionByName(existing), gap_days), batch_id
            )

    payments = staged.where(is_overdue()).select(
        "customer_id", "transaction_date", "premium_amount", "payment_status"
    )
    return StreamJob(payments, table, write_batch, table.read)


def _with_batch_time(rows: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which stays the same when a batch is replayed."""
    return rows.withColumn("batch_time", F.current_timestamp())


def _is_new() -> Column:
    """Return an aggregate that is true for groups not seen in any earlier batch.

    Requires the column added by ``_with_batch_time``.
    """
    return F.min("batch_time") == F.max("batch_time")


def _filter_by_keys(stream: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep stream rows that match the distinct ``keys``, using a broadcast or salted join."""
    if is_small(keys):
        return stream.join(F.broadcast(keys), keys.columns)
    row_hash = F.xxhash64(F.spark_partition_id(), *stream.columns)
    salted_stream = stream.withColumn(
        "_slice", F.pmod(row_hash, F.lit(STREAM_JOIN_SLICES))
    )
    replicated_keys = keys.withColumn(
        "_slice", F.explode(F.lit(list(range(STREAM_JOIN_SLICES))))
    )
    return salted_stream.join(replicated_keys, replicated_keys.columns).drop("_slice")


def _clean_feed_table(spark: SparkSession, path: str) -> AppendTable:
    schema = StructType([*TRANSACTION]).add("feed_seq", "long").add("kind", "integer")
    return AppendTable(spark, path, schema, section=F.col("kind"))


def _select_first_records(batch: DataFrame) -> DataFrame:
    """Select and parse the batch's records that have the lowest ``feed_seq`` seen for their id.

    Records are matched to state rows with a window rather than a join, so the batch and its state
    are computed only once. Spark also applies the rank filter before the shuffle, which drops
    duplicates within each task.
    """
    supersedes = F.col("displaces")
    window = Window.partitionBy("transaction_id").orderBy("feed_seq")
    earliest = batch.withColumn("place", F.rank().over(window)).where(
        F.col("place") == 1
    )
    flagged = earliest.withColumns(
        {"is_record": supersedes.isNull(), "displaces": F.max(supersedes).over(window)}
    )
    return cleaning.parse_fields(flagged.where("is_record"))


def _build_clean_and_superseded_rows(first_records: DataFrame) -> DataFrame:
    """Emit a clean row per valid record and a marker (id and sequence) per superseding record."""
    is_valid = ~F.array_contains(F.array(*map(F.isnull, TRANSACTION_FIELDS)), True)
    kinds = F.array(
        F.when(is_valid, _CLEAN_ROWS), F.when(F.col("displaces"), _DISPLACEMENTS)
    )
    details = {
        name: F.when(F.col("kind") == _CLEAN_ROWS, F.col(name))
        for name in DETAIL_FIELDS
    }
    exploded = first_records.withColumn("kind", F.explode(kinds))
    return exploded.dropna(subset=["kind", "transaction_id"]).withColumns(details)


def _bucket_count(spark: SparkSession, path: str) -> int:
    """Return the table's bucket count, saving it on first use.

    As with Spark's state store, it is pinned to the first run's number of shuffle partitions.
    """
    marker_path = f"{path}/buckets"
    if not files.read_text(spark, marker_path):
        files.write_text(
            spark, marker_path, spark.conf.get("spark.sql.shuffle.partitions")
        )
    return int(files.read_text(spark, marker_path))


def _build_upsert_job(changes: DataFrame, path: str, keys: Sequence[str]) -> StreamJob:
    table = UpsertTable(changes.sparkSession, path, changes.schema, keys)
    return StreamJob(changes, table, table.write_batch, table.read)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Eagerly cache a batch in this context, which commits its state and gives an accurate size."""
    try:
        rows.persist().count()
        yield
    finally:
        rows.unpersist()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` that the session has not set.

    A query copies the session config on start, so the settings are not needed afterwards.
    """
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
