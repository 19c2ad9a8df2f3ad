"""Registry of all jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from quayline.plans import (
    analytics,
    bronze,
    exports,
    gold,
    incremental,
    models,
    refresh,
    reports,
    silver,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        refresh,
        bronze,
        silver,
        gold,
        exports,
        incremental,
        reports,
        analytics,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Sort keys per visual; a "-" prefix means descending. Unlisted results sort by all columns in order.
DISPLAY_ORDER = {
    "top_products": ("sales_rank",),
    "top_categories": ("axis", "-net_sales"),
    "dimension_switch": ("axis", "-net_sales"),
    "profitability_map": ("-cost_ratio",),
    "discount_leakage": ("discount_rank",),
    "discount_axes": ("axis", "position"),
    "discount_by_market": ("level", "-discount_amount"),
    "risk_exposure": ("axis", "-revenue_at_risk"),
    "shipping_modes": ("-avg_variance",),
    "filter_domains": ("slicer", "position"),
    "product_rank_share": ("sales_rank",),
}


def sort_for_display(df: DataFrame, name: str) -> DataFrame:
    """Sort a job result or report pack dataset in the display order of its visual."""
    sort_keys = DISPLAY_ORDER.get(name.removeprefix("report_"), ())
    return df.orderBy(
        *(desc(key[1:]) if key[0] == "-" else key for key in sort_keys), *df.columns
    )


def get_job_description(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
