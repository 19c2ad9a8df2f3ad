"""URL filtering in Spark SQL, using explicit rules and a learned tree of path templates.

Each host's paths form a tree. Numbers and IDs in a segment are first replaced with placeholders.
Then, level by level, a branch is merged into the wildcard ``*`` if it is a rare branch of a node
with high fan-out, or if its bad URL rate does not differ significantly from its main sibling's. The
leaves are the templates, and a template is blocked if its smoothed bad URL rate meets a threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    when,
)

from quayline.llm.batches import to_valid_text
from quayline.operators.joins import skew_join
from quayline.session import materialise, materialise_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Eight or more hex digits and dashes, including a decimal digit, such as UUIDs and digests.
_HEX_ID = (
    r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*[0-9])(?![0-9-]+\b)[0-9A-Fa-f-]{8,}(?![0-9A-Za-z])"
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates."""

    levels: int = 6
    """Maximum tree depth. The last level treats the rest of the path as one segment."""
    variable_fan_out: int = 8
    """Minimum number of branches for a node's segment to be considered variable."""
    min_branch_urls: int = 5
    """Branches of a variable segment with fewer URLs than this are merged regardless of labels."""
    max_z: float = 1.96
    """Bad URL rates are considered similar if they differ by at most this many standard errors."""
    prior_share: float = 0.1
    """Prior bad URL rate, assumed for a template without labels."""
    prior_weight: float = 2.0
    """Weight of the prior, as a pseudocount of labels."""
    min_purity: float = 0.7
    """Minimum smoothed bad URL rate at which a template is blocked."""


def url_host(column: str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text after the first ``://``, up to ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(to_valid_text(column), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(column: str) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no host."""
    return regexp_extract(to_valid_text(column), _HOST_AND_PATH, 2)


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify the ``url`` of each row in ``pages_df`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.
    The longest matching rule applies, with ties broken by longer host and then by list order. URLs
    that match no rule fall back to their template's verdict. Training labels come from the rules
    where one matches, and otherwise from ``is_bad``, which may be noisy and is null if unknown.

    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated.
    Duplicate rows are all counted and returned, and null IDs are preserved. Other columns are
    ignored unless ``is_bad`` references them. Empty input returns an empty DataFrame.
    """
    parsed_df = pages_df.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        is_bad.alias("bad"),
    )
    normalised_path = regexp_replace(
        regexp_replace("path", _HEX_ID, "{id}"), "[0-9]+", "{n}"
    )
    urls_df = parsed_df.withColumns(
        {"shape": normalised_path, "fit": _match_longest_rule(rules)}
    )
    label = coalesce(col("fit.verdict") == BLOCK, "bad")
    templates_df = _build_templates(
        urls_df.select("host", "shape", label.alias("bad")), settings
    )
    template_verdict = when(col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return skew_join(urls_df, templates_df, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    )
    return coalesce(*matches, lit(None)).cast("struct<rule: string, verdict: string>")


def _build_templates(urls_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the ``template`` and its ``purity`` per ``host`` and normalised path (``shape``)."""
    counts_df = urls_df.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    # A path starts with a slash, so its segments are indexed from 1.
    segments = split("shape", "/", settings.levels + 1)
    shapes_df, metrics = materialise_with_metrics(
        counts_df.withColumn("template", lit("")), segments=F.max(size(segments))
    )
    for level in range(1, metrics["segments"] or 0):
        shapes_df = materialise(_descend(shapes_df, get(segments, level), settings))

    prior_bad_count = settings.prior_weight * settings.prior_share
    purity = (F.sum("bad") + prior_bad_count) / (
        F.sum("labelled") + settings.prior_weight
    )
    purity_df = shapes_df.groupBy("host", "template").agg(purity.alias("purity"))
    return skew_join(shapes_df.drop(*_COUNT_COLUMNS), purity_df, ["host", "template"])


def _descend(
    shapes_df: DataFrame, segment: Column, settings: TreeSettings
) -> DataFrame:
    """Append the next path segment to each template, or a wildcard if its branch is merged."""
    node_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    shapes_df = shapes_df.withColumn("segment", segment)
    branches_df = materialise(
        shapes_df.filter(col("segment").isNotNull())
        .groupBy(*branch_keys)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    nodes_df = branches_df.groupBy(*node_keys).agg(
        count("*").alias("fan_out"), F.max(struct("labelled", "bad")).alias("main")
    )
    is_variable = (col("fan_out") >= settings.variable_fan_out) & (
        col("urls") < settings.min_branch_urls
    )
    wildcards_df = (
        skew_join(branches_df, nodes_df.filter("fan_out > 1"), node_keys)
        .filter(is_variable | _is_similar_to_main_sibling(settings.max_z))
        .select(*branch_keys, lit("*").alias("wildcard"))
    )
    next_segment = coalesce("wildcard", "segment")
    return skew_join(shapes_df, wildcards_df, branch_keys, "left").select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        concat_ws("/", "template", next_segment).alias("template"),
    )


def _is_similar_to_main_sibling(max_z: float) -> Column:
    """Apply a two-proportion z-test against the sibling with most labels; null if unlabelled."""
    bad = col("bad")
    labelled = nullif("labelled", lit(0))
    main_bad = col("main.bad")
    main_labelled = nullif("main.labelled", lit(0))
    pooled_rate = (bad + main_bad) / (labelled + main_labelled)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / main_labelled)
    )
    return F.abs(bad / labelled - main_bad / main_labelled) <= max_z * std_error
