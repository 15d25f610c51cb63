"""Document quality filtering with two heuristic rules and an isolation forest over text statistics.

The forest is trained on good documents only, so it needs no examples of each kind of low-quality text. Labels are used
only to select the training rows and to calibrate the rejection threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm.corpus import (
    join_with_size_check,
    add_doc_key,
    validate_range,
    select_with_results,
    workspace,
)
from loadwright.llm.isolation_forest import IsolationForest
from loadwright.llm.text_statistics import (
    STATISTIC_COLUMNS,
    WORD_CLASS_PATTERNS,
    text_statistics,
)
from loadwright.operators.joins import join_lookup

# Model features as (numerator, denominator) pairs. Ratios avoid flagging a text as anomalous because of its length.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_words", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    *((word_class, "n_words") for word_class in WORD_CLASS_PATTERNS),
)

_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules and the isolation forest.

    A text fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` percent of
    its words are in repeats. The forest is fitted on at most ``max_training_rows`` good rows. When calibrating the
    threshold, rejecting a good document costs ``rejection_cost`` times as much as keeping a bad one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_training_rows: int = 20_000
    trees: int = 256
    rejection_cost: float = 2.0
    seed: int = 0


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text statistics and the ``base_failed``, ``anomaly_score`` and ``kept`` columns to each document.

    ``labels`` has a ``doc_id`` and a ``quality`` of 1 or 0. Labels containing a null are ignored, and conflicting
    labels resolve to the lower quality. The threshold minimizes the cost over all labelled rows that pass the base
    rules; ties resolve to the middle candidate. With fewer than two good rows, no forest is fitted and scores are
    null. In that case, or if there are no bad rows, only the base rules reject documents.

    Null or empty texts have no words and fail, and long texts are not truncated. Duplicate rows get the same result,
    and rows with a null id are treated as unlabelled. Empty input produces empty output. Input columns with the same
    names as the result columns are overwritten.
    """
    corpus = add_doc_key(docs)
    evaluated_df = corpus.join(
        _compute_verdicts(corpus, labels, rules).drop("doc_id"), "doc"
    )
    return select_with_results(
        evaluated_df, docs, *STATISTIC_COLUMNS, "base_failed", "anomaly_score", "kept"
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` marks as ``kept``, preserving all input columns."""
    corpus = add_doc_key(docs)
    rejected_df = (
        _compute_verdicts(corpus, labels, rules).where("NOT kept").select("doc")
    )
    return select_with_results(
        join_with_size_check(corpus, rejected_df, "left_anti"), docs
    )


def _compute_verdicts(
    corpus: DataFrame, labels: DataFrame, rules: QualityRules
) -> DataFrame:
    validate_range("trees", rules.trees, 1)
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.bool_and(F.col("quality").cast("boolean")).alias("is_good")
    )
    with workspace(corpus.sparkSession) as store:
        stats_df = store(
            join_lookup(
                text_statistics(corpus).withColumn("base_failed", base_failed),
                doc_labels_df,
                ["doc_id"],
            )
        )
        score = _fit_scorer(stats_df.where("is_good AND NOT base_failed"), rules)
        scored_df = storage.materialize(stats_df.withColumn("anomaly_score", score))
    threshold = _calibrate_threshold(
        scored_df.where("NOT base_failed").dropna(subset=["is_good", "anomaly_score"]),
        rules,
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed") & F.coalesce(_score_bin() <= threshold, F.lit(True)),
    )


def _fit_scorer(good_df: DataFrame, rules: QualityRules) -> Column:
    features = F.array(
        *(
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in RATIO_FEATURES
        )
    )
    # Pre-sample by a hash of the document key so that tasks send only about as many rows as are needed.
    sample_key = F.pmod(F.xxhash64("doc", F.lit(rules.seed)), 2**53) / 2**53
    sampled_df = good_df.where(sample_key * good_df.count() < rules.max_training_rows)
    training_rows = (
        sampled_df.orderBy(sample_key)
        .limit(rules.max_training_rows)
        .select(features)
        .collect()
    )
    if len(training_rows) < 2:
        return F.lit(None).cast("double")
    forest = IsolationForest.fit(
        np.array([row[0] for row in training_rows]), rules.trees, seed=rules.seed
    )

    @F.arrow_udf("double")
    def anomaly_score(vectors: pa.Array) -> pa.Array:
        return pa.array(
            forest.score(vectors.flatten().to_numpy().reshape(-1, len(RATIO_FEATURES)))
        )

    return anomaly_score(features)


def _score_bin() -> Column:
    return F.floor(F.col("anomaly_score") * _SCORE_BINS)


def _calibrate_threshold(labelled_df: DataFrame, rules: QualityRules) -> int:
    """Return the highest score bin to keep, minimizing misclassification cost over a histogram of labelled rows."""
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_BINS + 1))
    for is_good, score_bin, count in (
        labelled_df.groupBy("is_good", _score_bin()).count().collect()
    ):
        histogram[int(is_good), score_bin] = count
    if not bad_counts.any():
        return _SCORE_BINS
    cost = np.cumsum(bad_counts) + rules.rejection_cost * (
        good_counts.sum() - np.cumsum(good_counts)
    )
    best_bins = np.flatnonzero(cost == cost.min())
    return int(best_bins[len(best_bins) // 2])
