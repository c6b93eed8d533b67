"""Exactly-once Parquet sinks for ``foreachBatch``.

Each batch is written to its own directory and committed by writing an empty marker file. A batch
that Spark replays after a restart either overwrites its uncommitted directory or is skipped.
"""

import logging
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from duebook.operators.skew import join_lookup
from duebook.sources import files

log = logging.getLogger(__name__)

_BATCH, _SECTION = "_batch_id", "section"
_COMMIT_MARKER_PREFIX = "_committed_"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with tiered compaction.

    Every ``fan_in``-th batch compacts the batches since the previous compaction, every
    ``fan_in``-th compaction merges those in turn, and so on. Write amplification and the number of
    directories per read are therefore logarithmic in the batch count. Superseded directories are
    reused a full cycle later, which gives in-flight readers time to finish. ``fan_in`` and
    ``section`` must not change once the table exists.

    Attributes:
        section: assigns each row to one of a few numbered partitions, which can be read separately.
    """

    spark: SparkSession
    path: str
    schema: StructType
    _: KW_ONLY
    fan_in: int = 16
    section: Column | None = None

    @property
    def checkpoint(self) -> str:
        """Checkpoint location of the query that writes this table; keep it with the data."""
        return f"{self.path}/checkpoint"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, skipping it if it is already committed."""
        batch_dir = self._folder(batch_id)
        marker = f"{batch_dir}/{_COMMIT_MARKER_PREFIX}{batch_id}"
        if files.exists(self.spark, marker):
            log.info("batch %d is already in %s", batch_id, self.path)
            # A stateful query commits its state only when the batch is fully evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
            return

        version = F.lit(batch_id).cast("long")
        output_df = batch_df.select(*self.schema.names).withColumn(_BATCH, version)
        if self._span(batch_id) > 1:
            ids_to_compact = [
                older_id
                for older_id in self._batches()
                if self._absorbs(batch_id, older_id)
            ]
            output_df = self._current(output_df.unionByName(self._scan(ids_to_compact)))
        if self.section is None:
            output_df.write.parquet(batch_dir, "overwrite")
        else:
            self._in_sections(output_df).write.parquet(
                batch_dir, "overwrite", partitionBy=_SECTION
            )
        files.write_text(self.spark, marker, "")

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self._current(self._scan(self._batches())).drop(_BATCH)

    def read_apart(self, *sections: int) -> list[DataFrame]:
        """Return one DataFrame per requested partition, all from the same snapshot."""
        batch_ids = self._batches()
        return [
            self._current(self._scan(batch_ids, [section])).drop(_BATCH)
            for section in sections
        ]

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return versions_df

    def _in_sections(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SECTION, self.section)

    def _folder(self, batch_id: int) -> str:
        span = self._span(batch_id)
        return f"{self.path}/batches/{span}-{batch_id // span % (2 * self.fan_in)}"

    def _batches(self) -> list[int]:
        """Return the IDs of committed batches not superseded by compaction, newest first."""
        markers = files.glob_names(
            self.spark, f"{self.path}/batches/*/{_COMMIT_MARKER_PREFIX}*"
        )
        active_ids = []
        for batch_id in sorted(
            (int(name.removeprefix(_COMMIT_MARKER_PREFIX)) for name in markers),
            reverse=True,
        ):
            if not (active_ids and self._absorbs(active_ids[-1], batch_id)):
                active_ids.append(batch_id)
        return active_ids

    def _absorbs(self, batch_id: int, older_id: int) -> bool:
        return batch_id - older_id < self._span(batch_id)

    def _span(self, batch_id: int) -> int:
        """Return how many consecutive batches, ending with this one, its directory contains."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _scan(
        self, batch_ids: Sequence[int], sections: Sequence[int] | None = None
    ) -> DataFrame:
        paths = [self._folder(batch_id) for batch_id in batch_ids]
        if sections is not None:
            partition_names = {f"{_SECTION}={section}" for section in sections}
            paths = [
                f"{batch_dir}/{name}"
                for batch_dir in paths
                for name in partition_names.intersection(
                    files.glob_names(self.spark, f"{batch_dir}/*")
                )
            ]
        schema = StructType([*self.schema, StructField(_BATCH, LongType())])
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A table in which a batch's rows replace all earlier rows with the same keys.

    Each batch stores only its changes. ``section`` must be derived from the key columns.
    """

    keys: Sequence[str]

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``keys_df``, scanning only their partitions."""
        sections = None
        if self.section is not None:
            sections = [
                section
                for (section,) in keys_df.select(self.section).distinct().collect()
            ]
        versions_df = self._scan(self._batches(), sections)
        return self._current(
            join_lookup(versions_df, keys_df.select(*self.keys), self.keys, "left_semi")
        ).select(*self.schema.names)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_BATCH))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .where(F.col("_age") == 1)
            .drop("_age")
        )

    def _in_sections(self, df: DataFrame) -> DataFrame:
        """Repartition so one task writes each partition; keys are spread evenly across many."""
        return super()._in_sections(df).repartition(_SECTION)
