"""Skew-aware joins using broadcasting and key salting.

Small lookup tables are broadcast. Otherwise, sampling detects hot keys (keys with too many rows for
one task), and each is salted across several *slices*, or salt buckets. Sampling affects only
partitioning, never the join result.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.sources.scratch import materialize
from duebook.sources.sizes import is_small

log = logging.getLogger(__name__)

SLICE_ROWS_SETTING = "spark.duebook.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
SAMPLE_ROWS_PER_SLICE = 32

# Upper bound on slices per key and on the length of any list of hot keys or slice boundaries.
MAX_SLICES = 32_768

_FILTERING_JOINS = ("left_semi", "left_anti")
_HOT_KEY = "_hot_key"
_SLICES = "_slices"
_SALT = "_salt"


def slice_sample(rows: DataFrame, min_slice_rows: int = 1) -> tuple[DataFrame, int]:
    """Return a sample of the rows and the expected number of sampled rows per slice."""
    configured_slice_rows = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    slice_rows = max(configured_slice_rows, min_slice_rows)
    samples_per_slice = min(SAMPLE_ROWS_PER_SLICE, slice_rows)
    return (
        rows.sample(fraction=samples_per_slice / slice_rows, seed=0),
        samples_per_slice,
    )


def bounded_slice_sample(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a ``slice_sample`` capped at about a million rows by scaling up the slice size."""
    return slice_sample(rows, min_slice_rows=rows.count() // MAX_SLICES + 1)


@dataclass(frozen=True)
class KeySample:
    """A lazily computed ``slice_sample`` shared by several joins."""

    rows: DataFrame

    @cached_property
    def drawn(self) -> tuple[DataFrame, int]:
        """The materialized sample and the expected number of sampled rows per slice."""
        sample, samples_per_slice = slice_sample(self.rows)
        return materialize(sample, "key-sample"), samples_per_slice


def find_hot_keys(
    source: DataFrame | KeySample, keys: Sequence[str]
) -> DataFrame | None:
    """Return the hot keys and the number of slices each needs, or None if there are none.

    Only the ``MAX_SLICES`` most frequent keys are returned; the rest cause negligible skew.
    The result is collected so that both sides of a join and any retried tasks see the same keys.
    """
    rows = source.rows if isinstance(source, KeySample) else source
    if is_small(rows):
        return None
    sample, samples_per_slice = (
        slice_sample(rows.select(*keys)) if source is rows else source.drawn
    )
    num_slices = F.least(F.ceil(F.count("*") / samples_per_slice), F.lit(MAX_SLICES))
    hot_keys = (
        sample.groupBy(*keys)
        .agg(num_slices.alias(_SLICES))
        .where(F.col(_SLICES) > 1)
        .select(F.struct(*keys).alias(_HOT_KEY), _SLICES)
        .orderBy(F.desc(_SLICES))
        .limit(MAX_SLICES)
        .toArrow()
    )
    log.info("found %d hot values of %s", hot_keys.num_rows, ", ".join(keys))
    return rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | KeySample | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join rows to a lookup table on shared column names, broadcasting or salting as needed.

    Hot keys are salted with a hash of the row's values and its input partition ID. This spreads
    even duplicate rows from different partitions and, unlike a random salt, is stable on task retry.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        keys_from: an alternative source to sample for hot keys if ``rows`` is costly to recompute.
        spread_by: the columns to hash for the salt, so that unused columns can still be pruned.
    """
    if how not in ("left", "inner", *_FILTERING_JOINS):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(table):
        return rows.join(F.broadcast(table), join_keys, how)
    if how in _FILTERING_JOINS:
        table = table.select(*join_keys).distinct()
    hot_keys = find_hot_keys(rows if keys_from is None else keys_from, join_keys)
    if hot_keys is None:
        return rows.join(table, join_keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        matches_hot_key = [
            F.col(key).eqNullSafe(F.col(_HOT_KEY)[key]) for key in join_keys
        ]
        return df.join(F.broadcast(hot_keys), matches_hot_key, "left").select(
            *df.columns, salt.alias(_SALT)
        )

    num_slices = F.coalesce(_SLICES, F.lit(1))
    row_hash = F.xxhash64(F.spark_partition_id(), *(spread_by or rows.columns))
    salted_df = add_salt(
        rows, F.when(num_slices > 1, F.pmod(row_hash, num_slices)).otherwise(0)
    )
    replicated_lookup_df = add_salt(
        table, F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, _SALT], how).drop(_SALT)
