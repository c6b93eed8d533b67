"""Monthly roll-forward of in-force policies.

A policy can only change in a month in which it has a transaction. Movements are computed for those
months only and balances are their running totals, which avoids a row for every policy and month.
Transactions are first reduced to one per policy and month, so the month count bounds each window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import month_number
from duebook.operators.ordered import first_per_key
from duebook.schemas import ACTIVE, BILLING_ORDER, INSTALMENTS_PER_YEAR, MONEY_TOTAL

NEW, REVIVED, CHANGED, ENDED = MOVEMENTS = ("new", "revived", "changed", "ended")
OPENING, CLOSING = "opening", "closing"


def annual_premium() -> Column:
    """Annualize the instalment premium. An unknown or null frequency is treated as annual."""
    frequency = F.col("payment_frequency")
    multipliers = (
        F.when(frequency == name, count) for name, count in INSTALMENTS_PER_YEAR.items()
    )
    return (F.col("premium_amount") * F.coalesce(*multipliers, F.lit(1))).cast(
        MONEY_TOTAL
    )


def policy_movements(staged: DataFrame) -> DataFrame:
    """Return the ``movement`` and ``premium_change`` for each policy and month with a transaction.

    A policy is in force while its latest transaction, paid or not, has an active policy status. The
    movement is null if the policy stays in force at the same premium or stays out of force.
    """
    policy_states = staged.select(
        "policy_id",
        *BILLING_ORDER,
        F.trunc("transaction_date", "month").alias("month_start"),
        F.when(F.col("policy_status") == ACTIVE, annual_premium()).alias("in_force"),
    )
    latest_first = [F.desc(name) for name in BILLING_ORDER]
    policy_window = Window.partitionBy("policy_id").orderBy("month_start")
    current = F.col("in_force")
    previous = F.lag("in_force").over(policy_window)
    entry_type = F.when(F.count(current).over(policy_window) == 1, NEW).otherwise(
        REVIVED
    )
    movement = (
        F.when(current.eqNullSafe(previous), None)
        .when(current.isNull(), ENDED)
        .when(previous.isNull(), entry_type)
        .otherwise(CHANGED)
    )
    return first_per_key(
        policy_states, ["policy_id", "month_start"], latest_first
    ).select(
        "policy_id",
        "month_start",
        movement.alias("movement"),
        (F.zeroifnull(current) - F.zeroifnull(previous)).alias("premium_change"),
    )


def premium_movement(staged: DataFrame) -> DataFrame:
    """Return the monthly ``policy_count`` and ``annual_premium`` for each movement and balance.

    Every month from the first transaction to the last has all six rows. The opening premium and
    the four movements sum to the closing premium, so ended premium is negative.
    """
    running_window = Window.orderBy("month_start")
    policies = {name: F.col(f"{name}_policies") for name in MOVEMENTS}
    premiums = {name: F.col(f"{name}_premium") for name in MOVEMENTS}
    net_policies = policies[NEW] + policies[REVIVED] - policies[ENDED]
    for measure, net_change in (
        (policies, net_policies),
        (premiums, sum(premiums.values())),
    ):
        measure[CLOSING] = F.sum(net_change).over(running_window)
        measure[OPENING] = measure[CLOSING] - net_change

    line_items = (
        F.struct(
            F.lit(name).alias("movement"),
            policies[name].alias("policy_count"),
            premiums[name].cast(MONEY_TOTAL).alias("annual_premium"),
        )
        for name in (OPENING, *MOVEMENTS, CLOSING)
    )
    totals = _fill_missing_months(_monthly_totals(policy_movements(staged)))
    return totals.withColumn("lines", F.array(*line_items)).select(
        "month_start", F.inline("lines")
    )


def _monthly_totals(movements: DataFrame) -> DataFrame:
    aggregations = []
    for name in MOVEMENTS:
        change = F.when(F.col("movement") == name, F.col("premium_change"))
        aggregations.append(F.count(change).alias(f"{name}_policies"))
        aggregations.append(F.sum(change).alias(f"{name}_premium"))
    return movements.groupBy("month_start").agg(*aggregations)


def _fill_missing_months(totals: DataFrame) -> DataFrame:
    """Add rows for months without transactions and fill null totals with zero."""
    month = F.col("month_start")
    offset = F.col("months_ahead")
    gap = (
        month_number(F.lead(month).over(Window.orderBy(month)))
        - month_number(month)
        - 1
    )
    measures = totals.drop("month_start").columns
    return (
        totals.withColumn("gap", F.zeroifnull(gap).cast("int"))
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            F.add_months(month, offset).alias("month_start"),
            *(
                F.zeroifnull(F.when(offset == 0, F.col(name))).alias(name)
                for name in measures
            ),
        )
    )
