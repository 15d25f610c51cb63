import random
import re
from collections import Counter

import numpy as np

from loadwright.llm import jobs
from loadwright.llm.isolation_forest import IsolationForest
from loadwright.llm.quality import QualityRules, _calibrate_threshold, evaluate_quality
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    generate_prose,
    run_reference_query,
)
from tests.support import assert_same_multiset, bag, make_df, read_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def labels(*rows):
    return make_df("doc_id bigint, quality int", *rows)


def test_isolation_forest_detects_outlier_in_constant_feature():
    inliers = np.column_stack(
        [np.random.default_rng(0).normal(0.5, 0.02, 500), np.zeros(500)]
    )
    forest = IsolationForest.fit(inliers)
    assert (
        forest.score(np.array([[0.5, 0.6], [0.9, 0.0]])).min()
        > forest.score(inliers).max()
    )


def test_anomaly_scores_match_recursive_tree_traversal():
    train_rows, test_rows = np.random.default_rng(1).beta(2, 9, (2, 32, 3))
    forest = IsolationForest.fit(train_rows, trees=9, rows_per_tree=32)

    def average_path_length(size):
        return (
            2 * (np.log(size - 1) + np.euler_gamma - (size - 1) / size)
            if size > 2
            else float(size == 2)
        )

    def path_length(row, tree, node, samples):
        if len(samples) < 2 or node >= 32:
            return average_path_length(len(samples))
        feature = forest.feature[tree, node]
        threshold = forest.cut[tree, node]
        is_right = row[feature] > threshold
        return 1 + path_length(
            row,
            tree,
            2 * node + is_right,
            [x for x in samples if (x[feature] > threshold) == is_right],
        )

    lengths = [
        np.mean([path_length(row, tree, 1, train_rows) for tree in range(9)])
        for row in test_rows
    ]
    assert np.allclose(
        forest.score(test_rows),
        [2 ** -(length / average_path_length(32)) for length in lengths],
    )


def test_calibration_selects_median_of_min_cost_thresholds():
    labelled_scores = [
        (True, 0.1),
        (False, 0.2),
        (True, 0.25),
        (False, 0.5),
        (False, 0.75),
    ]
    assert (
        _calibrate_threshold(
            make_df("is_good boolean, anomaly_score double", *labelled_scores),
            QualityRules(),
        )
        == (250 + 500) // 2
    )


def test_statistics_match_hand_computed_values():
    text = "a b c d\n\né# <b>\na b c d\n \n \nx a b c"
    assert bag(
        evaluate_quality(documents([(1, text)]), labels()), *BASE_COLUMNS, "kept"
    ) == [(1, 14, 17, 3, 1, 11, True, False)]


def test_statistics_match_python_reference():
    def compute_statistics(text):
        words = re.findall(r"[^ \t-\r]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(trigrams)
        n_repeated = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
            words
        ) < 50 or 2 * n_repeated > len(words)
        return (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
            failed,
        )

    rng, fragments = random.Random(3), [
        "a",
        "A",
        "é#",
        "😀",
        "<|>",
        "\u00a0",
        " ",
        " ",
        "\t",
        "\r",
        "\n",
        "\n",
        "\v",
    ]
    texts = [
        (index, "".join(rng.choices(fragments, k=rng.randrange(900))))
        for index in range(200)
    ] + edge_case_texts()
    actual = (
        evaluate_quality(documents(texts), labels()).select(*BASE_COLUMNS).collect()
    )
    assert_same_multiset(
        actual, [(doc_id, *compute_statistics(text or "")) for doc_id, text in texts]
    )


def test_edge_case_rows_without_labels_fall_back_to_base_rules():
    docs_df = documents(edge_case_texts())
    result_df = evaluate_quality(docs_df, labels((None, 1), (1006, None)))
    assert_same_multiset(
        result_df.select(*BASE_COLUMNS).collect(),
        run_reference_query("rule_statistics", documents=docs_df),
    )
    assert result_df.where("kept = base_failed OR anomaly_score IS NOT NULL").isEmpty()


def test_generalizes_to_unlabelled_type_of_low_quality_text():
    good_texts = [(index, generate_prose(index, 200)) for index in range(60)]
    table_texts = [
        (100 + index, generate_prose(100 + index, 200).replace(" ", " | "))
        for index in range(5)
    ]
    uppercase_texts = [(200, generate_prose(200, 200).upper().replace(" ", "!! "))]
    label_rows = [(index, 1) for index in range(40)] + [
        (100, 0),
        (100, 1),
        (101, 0),
        (102, 0),
    ]
    result_df = evaluate_quality(
        documents(good_texts + table_texts + uppercase_texts + edge_case_texts()),
        labels(*label_rows),
    )
    assert bag(result_df.where("NOT kept AND doc_id BETWEEN 0 AND 999"), "doc_id") == [
        (row[0],) for row in table_texts + uppercase_texts
    ]


def test_empty_input():
    assert evaluate_quality(documents([]), labels((1, 1))).collect() == []


def test_accuracy_on_held_out_labels(spark, sample_corpus):
    train_labels_df = jobs.read_table(spark, sample_corpus, "labels").where(
        "doc_id % 2 = 0"
    )
    result_df = evaluate_quality(
        jobs.read_documents(spark, sample_corpus), train_labels_df
    ).where("NOT base_failed")
    predictions = dict(result_df.select("doc_id", "kept").collect())
    held_out = [
        row
        for row in read_rows(sample_corpus, "labels")
        if row["doc_id"] % 2 and row["doc_id"] in predictions
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]] == quality
                    for row in held_out
                    if row["quality"] == quality
                ]
            )
            > 0.95
        )


def test_job_on_sample_corpus(spark, sample_corpus):
    expected = run_reference_query(
        "rule_statistics", documents=jobs.read_documents(spark, sample_corpus)
    )
    assert_same_multiset(
        jobs.quality_verdicts(spark, sample_corpus).select(*BASE_COLUMNS).collect(),
        expected,
    )
