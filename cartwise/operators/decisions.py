"""Readings of an A/B test: the ordered funnel and the lift between the groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.expressions import safe_div
from cartwise.operators.experiments import EVENT_TYPES

#: Half the width of a 95 % confidence interval, in standard errors.
Z_95 = 1.96
METRICS = ["conversion", "revenue", "margin"]


def ordered_funnel(events: DataFrame) -> DataFrame:
    """How many journeys went from view to click, cart and purchase in that order, per group.

    A journey is one user and product within a group, with at least one view. Each
    step needs an event no earlier than the first one that completed the step before.
    The steps are running maxima over a journey in time order, so even a very long
    journey is read as a stream.
    """
    journey = ["experiment_group", "user_id", "product_id"]
    stage = F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.col("event_type"))
    # Events of the same time are in order, so the earlier step comes first.
    so_far = (Window.partitionBy(*journey).orderBy("arrived_at", "stage").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = events.select(*journey, "arrived_at", stage.alias("stage"))
    reached = F.col("stage") == 1
    for step in range(1, len(EVENT_TYPES) + 1):
        rows = rows.withColumn(f"did_{step}", F.max(reached).over(so_far))
        reached = (F.col("stage") == step + 1) & F.col(f"did_{step}")
    done = rows.groupBy(*journey).agg(*[F.max(f"did_{s}").alias(f"did_{s}") for s in range(1, len(EVENT_TYPES) + 1)]).where("did_1")
    names = ["n_viewed", "n_clicked", "n_carted", "n_purchased"]
    counts = done.groupBy("experiment_group").agg(*[F.count_if(f"did_{s}").alias(n) for s, n in enumerate(names, 1)])
    rates = [(safe_div(b, a) * 100.0).alias(n) for a, b, n in zip(names, names[1:], ["click_percent", "cart_percent", "purchase_percent"])]
    return counts.select("experiment_group", *names, *rates)


def experiment_lift(events: DataFrame, control: str = "control", treated: str = "margin_boost") -> DataFrame:
    """Difference per user between two groups in conversion, revenue and margin, with 95 % intervals.

    A unit is one user within a group. There are always three rows; without units a
    mean is null, and with fewer than two in a group there is no interval.
    """
    bought = F.col("event_type") == "purchase"
    units = events.groupBy("experiment_group", "user_id").agg(
        F.max(bought).cast("double").alias("conversion"), F.sum("revenue").alias("revenue"),
        F.sum(F.when(bought, F.col("margin")).otherwise(0.0)).alias("margin"))
    summary = []
    for side, group in (("control", control), ("boost", treated)):
        mine = F.col("experiment_group") == group
        summary.append(F.count_if(mine).alias(f"n_{side}"))
        for m in METRICS:
            summary += [F.avg(F.when(mine, F.col(m))).alias(f"mean_{side}_{m}"), F.var_samp(F.when(mine, F.col(m))).alias(f"var_{side}_{m}")]
    one = units.agg(*summary)
    metric = lambda m: F.struct(F.lit(m).alias("metric"), *[F.col(f"{what}_{side}_{m}").alias(f"{what}_{side}") for what in ("mean", "var") for side in ("control", "boost")])
    rows = one.select("n_control", "n_boost", F.explode(F.array(*[metric(m) for m in METRICS])).alias("m")).select("n_control", "n_boost", "m.*")
    error = F.when((F.col("n_control") >= 2) & (F.col("n_boost") >= 2),
                   F.sqrt(F.col("var_control") / F.col("n_control") + F.col("var_boost") / F.col("n_boost")))
    low, high = F.col("lift") - Z_95 * F.col("standard_error"), F.col("lift") + Z_95 * F.col("standard_error")
    return (rows.withColumn("lift", F.col("mean_boost") - F.col("mean_control")).withColumn("standard_error", error)
            .select("metric", "n_control", "n_boost", "mean_control", "mean_boost", "lift", "standard_error", low.alias("ci_low"), high.alias("ci_high"),
                    ((low > 0) | (high < 0)).alias("significant")))
