"""Tests for physical plan properties that matter at scale: scans, pushdown and shuffles."""

import re
from pathlib import Path
from unittest import mock

import pytest

from duebook import session
from duebook.models import overdue_risk
from duebook.operators import (
    cleaning,
    feed_profile,
    quality,
    reconciliation,
    reports,
    skew,
    star,
)
from duebook.operators.components import connected_components
from duebook.queries.models import RISK_CUTOFF
from duebook.sources import scratch, sizes
from duebook.sources.tables import RAW_FEED, STAGED, read_star_schema
from tests.helpers import get_physical_plan, session_settings, written_plans


@pytest.fixture
def stored_star(spark, data_root):
    return read_star_schema(spark, f"{data_root}/sf0.1")


@pytest.fixture
def raw(spark, data_root):
    return RAW_FEED.read(spark, f"{data_root}/sf0.001")


def shuffle_keys(df):
    """Return the first partitioning key of each hash shuffle in the physical plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


def fact_scan(spark, df):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        (scan,) = re.findall(r"FileScan.*fact_transaction.*", get_physical_plan(df))
    return scan


def test_dedup_and_profiling_share_one_scan_and_one_shuffle(raw):
    profiled = feed_profile.deduplicate_with_profile(raw)
    assert get_physical_plan(profiled).count("FileScan") == 1
    assert shuffle_keys(profiled) == ["transaction_id"]


def test_duplicates_are_dropped_before_shuffle(raw):
    _, pre_shuffle_plan = get_physical_plan(cleaning.dedup_keep_first(raw)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "report, pushed",
    [
        (reports.mart_overdue_by_province, "EqualNullSafe(payment_status,Overdue)"),
        (reports.high_priority_transactions, "EqualNullSafe(payment_status,Overdue)"),
        (quality.negative_premiums, "LessThan(premium_amount,0.00)"),
    ],
)
def test_filters_are_pushed_down_to_fact_scan(
    spark, stored_star, any_size, report, pushed
):
    assert pushed in fact_scan(spark, report(stored_star))


def test_report_prunes_unused_fact_columns(spark, stored_star, any_size):
    read_schema = (
        "struct<customer_id:string,policy_id:string,premium_amount:decimal(18,2)>"
    )
    assert fact_scan(spark, reports.premium_by_province(stored_star)).endswith(
        read_schema
    )


def test_facts_are_not_shuffled_for_large_dimensions_with_no_selected_columns(
    spark, stored_star
):
    threshold_below_both_dims = (
        sizes.estimated_bytes(stored_star.customers.select("customer_id")) - 1
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold_below_both_dims}
    ):
        assert shuffle_keys(reports.premium_by_month(stored_star)) == ["year"]


def test_orphan_check_against_large_dimension_does_not_shuffle_facts(
    spark, stored_star
):
    threshold_below_dim = (
        sizes.estimated_bytes(stored_star.customers.select("customer_id")) - 1
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold_below_dim}
    ):
        assert not shuffle_keys(
            quality.orphan_customers(stored_star.facts, stored_star.customers)
        )


def test_only_dimensions_within_threshold_are_broadcast(spark, stored_star):
    threshold = sizes.estimated_bytes(stored_star.dates) * 2
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        skew.SLICE_ROWS_SETTING: 10**9,
    }
    with session_settings(spark, settings):
        plan = get_physical_plan(star.payment_mart(stored_star))
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["date_key"]


def test_facts_are_filtered_to_lapsed_policies_before_customer_join(
    stored_star, as_if_large
):
    plan = get_physical_plan(reports.high_priority_transactions(stored_star))
    joins_top_down = re.findall(r"SortMergeJoin \[(\w+).*?\], (Inner|LeftOuter)", plan)
    assert joins_top_down == [("customer_key", "LeftOuter"), ("policy_key", "Inner")]
    assert "date_key" not in plan


def test_reconciliation_shuffles_only_rows_in_overlapping_period(
    spark, data_root, stored_star
):
    staged = STAGED.read(spark, f"{data_root}/sf0.1")
    low_threshold_settings = {
        "spark.sql.autoBroadcastJoinThreshold": 20_000,  # Too low to broadcast the period's IDs.
        "spark.sql.maxMetadataStringLength": 10_000,
    }
    with session_settings(spark, low_threshold_settings):
        plan = get_physical_plan(
            reconciliation.staging_fact_differences(staged, stored_star.facts)
        )
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert (
        len(re.findall(r"GreaterThanOrEqual\((?:transaction_date|date_key)", plan)) == 2
    )
    assert len(re.findall("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)) == 2


def test_overdue_risk_computes_policy_history_once(spark, data_root, as_if_large):
    with written_plans() as plans:
        scored = overdue_risk.fit_and_score(
            STAGED.read(spark, f"{data_root}/sf0.001"), RISK_CUTOFF
        )
    assert sum("Window" in plan for plan in [*plans, get_physical_plan(scored)]) == 1


def test_cleanup_deletes_only_finished_intermediate_tables(spark, tmp_path):
    def list_edge_dirs():
        return set(
            Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING)).glob("duebook-edges-*")
        )

    before = list_edge_dirs()
    components = connected_components(
        spark.range(40).selectExpr("id", "id + 1 AS next")
    )
    assert (
        list_edge_dirs() == before
        and components.select("component").distinct().count() == 1
    )

    spark.range(3).write.parquet(f"{tmp_path}/own")
    scratch.release_materialized(external_df := spark.read.parquet(f"{tmp_path}/own"))
    assert external_df.count() == 3


def test_job_cleans_up_scratch_tables_from_all_its_threads(spark):
    def list_scratch_dirs():
        return list(
            Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING)).glob("duebook-step-*")
        )

    def run_step():
        return scratch.materialize(spark.range(3), "step")

    with scratch.freeing_scratch():
        result = scratch.materialize_with_cleanup(
            lambda: run_step().union(run_step()), "step"
        )
        session.run_concurrently(spark, [run_step])
        assert (len(list_scratch_dirs()), result.count()) == (2, 6)
    assert not list_scratch_dirs()


def test_facts_are_sampled_once_for_all_large_dimensions(stored_star, as_if_large):
    with mock.patch.object(skew, "slice_sample", wraps=skew.slice_sample) as sample_spy:
        star.payment_mart(stored_star)
    assert sample_spy.call_count == 1


def test_build_session_fails_on_cluster_without_shared_folder():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with mock.patch(
        "pyspark.sql.SparkSession.Builder.getOrCreate", return_value=cluster_session
    ):
        with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
            session.build_session()


def test_intermediate_tables_are_written_to_shared_folder(spark):
    (part_file,) = scratch.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get(scratch.SHARED_FOLDER_SETTING) in part_file
