"""What-if pricing. Lines are aggregated once, and scenarios run on the small aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from quayline.functions.numbers import round_to_cents, or_zero, ratio
from quayline.operators.joins import join_groups
from quayline.semantic.groups import evaluate
from quayline.semantic.measures import Scenario, required_aggregates, measure_columns

# Scenario parameter values, as integer percents, units and basis points to avoid float drift.
SURCHARGE_PERCENTS = range(0, 51, 5)
MOQ_THRESHOLDS = range(0, 101, 5)
REBATE_SHIFT_POINTS = range(0, 501, 50)


def scenario_grid(lines: DataFrame) -> DataFrame:
    """Compute costs and profit per market for every combination of the three parameters."""
    measures = [
        "freight_cost",
        "moq_penalty",
        "cost_to_serve",
        "rebate",
        "true_net_profit",
    ]
    scenario = Scenario(
        freight_surcharge=col("surcharge_pct") / 100,
        moq_threshold=col("moq_threshold"),
        rebate_shift=col("shift_bp") / 10_000,
    )
    invariant_aggregates = [
        name for name in required_aggregates(measures) if name != "lines_below_moq"
    ]
    below_moq_count = F.sum(when(scenario.is_below_moq(), col("count")))
    counts_by_threshold = (
        lines.groupBy("market", "quantity")
        .count()
        .withColumn("moq_threshold", explode(lit(list(MOQ_THRESHOLDS))))
        .groupBy("market", "moq_threshold")
        .agg(or_zero(below_moq_count).alias("lines_below_moq"))
    )
    return (
        join_groups(
            counts_by_threshold,
            evaluate(lines, invariant_aggregates, ["market"]),
            ["market"],
            "inner",
        )
        .withColumn("surcharge_pct", explode(lit(list(SURCHARGE_PERCENTS))))
        .withColumn("shift_bp", explode(lit(list(REBATE_SHIFT_POINTS))))
        .select(
            "market",
            "surcharge_pct",
            "moq_threshold",
            "shift_bp",
            *measure_columns(measures, scenario),
        )
    )


def freight_break_even(lines: DataFrame) -> DataFrame:
    """Compute the freight surcharge at which each category's true net profit falls to zero."""
    category_totals = evaluate(
        lines, ["base_freight", "true_net_profit"], ["category_name"]
    )
    worst_case_profit = (
        col("true_net_profit") - col("base_freight") * max(SURCHARGE_PERCENTS) / 100
    )
    return category_totals.withColumns(
        {
            "break_even_surcharge": ratio("true_net_profit", "base_freight"),
            "survives_max_surcharge": round_to_cents(worst_case_profit) >= 0,
        }
    )
