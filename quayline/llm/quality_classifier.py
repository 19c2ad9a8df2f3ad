"""An interpretable quality classifier built from a small set of weighted rules (RuleFit).

Shallow trees are trained on text statistics. Each root-to-node path becomes a conjunctive rule,
and a lasso logistic regression selects and weights a few of them (Friedman and Popescu, "Predictive
learning via rule ensembles", 2008). The model compiles to a single column expression, so scoring a
corpus is a scan with no Python UDF or shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count_if,
    exp,
    greatest,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from quayline.llm.batches import pack_row, to_valid_text
from quayline.session import materialise

MAX_TRAINING_ROWS = 20_000
NUM_TREES = 16
TREE_DEPTH = 3
LASSO_PENALTY = 0.003

# Character classes whose fraction of the text is used as a feature.
CHARACTER_CLASSES = {
    "upper_share": r"\p{Lu}",
    "digit_share": r"[0-9]",
    "symbol_share": r"[#*$%&|<>{}=_~^\\]",
    "stop_share": r"[.,;:]",
    "exclamation_share": r"[!?]",
}

_BRANCH = re.compile(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


class Condition(NamedTuple):
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability expression over the columns of :func:`compute_text_statistics`."""
        terms = (
            when(_rule_to_predicate(rule), w).otherwise(0.0)
            for rule, w in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def compute_text_statistics(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    """Compute non-null features of each full ``text``, with ``passthrough_col`` as ``carried``."""

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    tokenised_df = documents.select(
        passthrough_col.alias("carried"), to_valid_text("text").alias("text")
    ).select(
        "*",
        length("text").alias("chars"),
        regexp_extract_all("text", lit(r"\S+"), 0).alias("words"),
        regexp_extract_all("text", lit(r"[^\n]+"), 0).alias("lines"),
    )
    n_chars = col("chars")
    n_words = size("words")
    n_lines = size("lines")
    n_distinct_words = size(array_distinct("words"))
    statistics = {
        "word_count": n_words.cast("double"),
        "chars_per_word": safe_ratio(n_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "distinct_word_share": safe_ratio(n_distinct_words, n_words),
        # Unlike distinct_word_share, this exponent barely decreases as natural text gets longer.
        "vocabulary_growth": log(n_distinct_words + 2) / log(n_words + 2),
        "distinct_line_share": safe_ratio(size(array_distinct("lines")), n_lines),
    }
    for name, pattern in CHARACTER_CLASSES.items():
        statistics[name] = safe_ratio(regexp_count("text", lit(pattern)), n_chars)
    return tokenised_df.select(
        "carried", *(value.alias(name) for name, value in statistics.items())
    )


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    penalty: float = LASSO_PENALTY,
    seed: int = 0,
) -> RuleEnsemble:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Uses at most ``max_training_rows`` labelled ids, sampled by hash. Null ids and labels are
    ignored, training rows are deduplicated, and conflicting labels are resolved by majority vote,
    with ties labelled good. If fewer than two classes remain, the model predicts the smoothed
    fraction of good documents.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    majority_labels = valid_labels.groupBy("doc_id").agg(
        F.round(avg("quality")).alias("label")
    )
    # Downsample the ids first so the task that applies the limit stays small at any input size.
    sample_key = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2**53
    downsampled_labels = majority_labels.filter(
        sample_key * majority_labels.count() < 2 * max_training_rows
    )
    train_labels = downsampled_labels.orderBy(sample_key, "doc_id").limit(
        max_training_rows
    )
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(train_labels), "doc_id"
    )
    features_df = compute_text_statistics(
        labelled_df, struct("doc_id", "label")
    ).distinct()
    feature_names = features_df.columns[1:]
    # Sort the bounded sample into one partition so the fit doesn't depend on input partitioning.
    sorted_df = features_df.orderBy(*features_df.columns).limit(max_training_rows)
    train_df = materialise(sorted_df.select("carried.label", *feature_names))
    n_bad, n_good = train_df.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()

    rules = _fit_tree_rules(train_df, feature_names, seed) if n_bad and n_good else []
    if not rules:
        return RuleEnsemble(math.log((n_good + 1) / (n_bad + 1)), {})
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, maxIter=60, tol=1e-5
    )
    model = lasso.fit(
        _with_features(
            train_df, [_rule_to_predicate(rule).cast("double") for rule in rules]
        )
    )
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or overwrite ``score``, the predicted probability that the text is of good quality.

    Only ``text`` is read, without truncation, and null is treated as empty. Identical texts get
    identical scores, and empty input gives empty output.
    """
    features_df = compute_text_statistics(documents, pack_row(documents, "score"))
    return features_df.select("carried.*", model.probability().alias("score"))


def _rule_to_predicate(rule: Rule) -> Column:
    predicates = (
        col(name) > threshold if above else col(name) <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


def _with_features(
    train_df: DataFrame, feature_cols: Sequence[Column | str]
) -> DataFrame:
    return train_df.select(
        "label", array_to_vector(array(*feature_cols)).alias("features")
    )


def _fit_tree_rules(
    train_df: DataFrame, feature_names: Sequence[str], seed: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=NUM_TREES,
        maxDepth=TREE_DEPTH,
        maxBins=128,
        minInstancesPerNode=3,
        seed=seed,
    ).fit(_with_features(train_df, feature_names))
    return sorted(set(_parse_tree_paths(forest.toDebugString, feature_names)))


def _parse_tree_paths(
    debug_string: str, feature_names: Sequence[str]
) -> Iterator[Rule]:
    """Yield each root-to-node path in a forest's debug string, dropping redundant conditions."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature)], comparison == ">", float(threshold)
        )
        tightest_bounds = {
            (condition.statistic, condition.above): condition
            for condition in path.values()
        }
        yield tuple(sorted(tightest_bounds.values()))
