"""Project policy counts by status using a Markov chain with one step per instalment."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.history import policy_timelines
from duebook.operators.skew import join_lookup
from duebook.sources.scratch import materialize

# Chains with at most this many transitions are iterated within one row; larger ones use joins.
MAX_MOVES_IN_ONE_ROW = 2_000


def status_moves(staged: DataFrame) -> DataFrame:
    """Estimate the transition probability (``chance``) from each ``source`` to each ``target``.

    Every status has a self-transition, whose ``policies`` counts the policies now in that status.
    A status with no observed outgoing transitions is treated as an absorbing state.
    """
    counts_df = (
        policy_timelines(staged.where(F.col("policy_status").isNotNull()))
        .with_next("policy_status")
        .rows()
        .groupBy(
            F.col("policy_status").alias("source"),
            F.coalesce("next_policy_status", "policy_status").alias("target"),
        )
        .agg(
            F.count_if("has_next").alias("pairs"),
            F.count_if(~F.col("has_next")).alias("policies"),
        )
    )
    self_loop = F.struct(
        F.col("source").alias("target"),
        F.lit(0).alias("pairs"),
        F.lit(0).alias("policies"),
    )
    outgoing_total = F.sum("pairs").over(Window.partitionBy("source"))
    return (
        counts_df.select(
            "source",
            F.inline(F.array(F.struct("target", "pairs", "policies"), self_loop)),
        )
        .groupBy("source", "target")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("policies").cast("double").alias("policies"),
        )
        .withColumn(
            "chance", F.coalesce(F.try_divide("pairs", outgoing_total), F.lit(1.0))
        )
        .drop("pairs")
    )


def project_statuses(staged: DataFrame, steps: int = 24) -> DataFrame:
    """Project ``expected_policies`` per ``policy_status`` and ``step``; step 0 is the present."""
    transitions_df = materialize(status_moves(staged), "status-moves")
    project = (
        _project_in_one_row
        if transitions_df.count() <= MAX_MOVES_IN_ONE_ROW
        else _project_by_joins
    )
    projected_df = project(transitions_df, steps).toDF(
        "step", "policy_status", "expected_policies"
    )
    return projected_df.withColumn("step", F.col("step").cast("long"))


def _project_in_one_row(moves: DataFrame, steps: int) -> DataFrame:
    def collect_status_map(column: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("target", column))).alias(
            column
        )

    def sum_inflows(incoming: Column, state: Column) -> Column:
        return F.aggregate(
            incoming,
            F.lit(0.0),
            lambda acc, edge: acc + state[edge.source] * edge.chance,
        )

    def append_next_state(states: Column, _step: Column) -> Column:
        state = F.element_at(states, -1)
        next_state = F.transform_values(
            "incoming", lambda _, edges: sum_inflows(edges, state)
        )
        return F.array_append(states, next_state)

    chain_df = (
        moves.groupBy("target")
        .agg(
            F.sort_array(F.collect_list(F.struct("source", "chance"))).alias(
                "incoming"
            ),
            F.sum("policies").alias("policies"),
        )
        .agg(collect_status_map("incoming"), collect_status_map("policies"))
    )
    initial_states = F.array("policies").cast("array<map<string,double>>")
    states = F.aggregate(
        F.array_repeat(F.lit(0), steps), initial_states, append_next_state
    )
    steps_df = chain_df.select(F.posexplode(states).alias("step", "state"))
    return steps_df.select("step", F.explode("state"))


def _project_by_joins(moves: DataFrame, steps: int) -> DataFrame:
    def materialize_state(df: DataFrame, expected: Column) -> DataFrame:
        by_status = df.groupBy(F.col("target").alias("source"))
        totals_df = by_status.agg(F.sum(expected).alias("expected"))
        return materialize(totals_df, "status-step")

    states = [materialize_state(moves, F.col("policies"))]
    for _ in range(steps):
        flows_df = join_lookup(moves, states[-1], "source")
        states.append(materialize_state(flows_df, F.col("expected") * F.col("chance")))
    step_dfs = (df.select(F.lit(step), "*") for step, df in enumerate(states))
    return reduce(DataFrame.union, step_dfs)
