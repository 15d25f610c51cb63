import math
import zlib
from collections import Counter, defaultdict

import pytest

from loadwright.llm import jobs
from loadwright.llm.ppm import PpmModel
from loadwright.llm.scoring import score_documents
from tests.llm.corpora import (
    documents,
    lower,
    edge_case_texts,
    generate_prose,
    load_sample_texts,
    split_words,
)
from tests.support import make_df


def tokens(text):
    return [*split_words(lower(text)), None]


def steps(text, order):
    data = b"\xfe" * order + " ".join(split_words(lower(text))).encode() + b"\xff"
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def build_reference_ppm(training, order):
    """Build a reference PPM scorer that processes a text byte by byte with an explicit exclusion set."""
    trie = defaultdict(Counter)
    for context, byte in (step for text in training for step in steps(text, order)):
        for start in range(order + 1):
            trie[context[start:]][byte] += 1

    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (trie.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*step)) for step in steps(text, order)
    )


def build_reference_token_model(training):
    counts = Counter(token for text in training for token in tokens(text))
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in tokens(text)]
        log_probs = (
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), total, sum(log_probs)

    return score


@pytest.mark.parametrize(
    ("training", "order", "max_broadcast"),
    [
        (
            [
                generate_prose(1, 500),
                generate_prose(1006, 90),
                generate_prose(1006, 90),
                None,
                "z" * 3000,
            ],
            5,
            200,
        ),
        ([generate_prose(2, 300)], 2, 10**6),
        ([], 3, 10),
    ],
    ids=["joined", "broadcast", "untrained"],
)
def test_edge_case_scores_match_reference(training, order, max_broadcast):
    rows = score_documents(
        documents(edge_case_texts()),
        make_df("text string", *zip(training)),
        order,
        max_broadcast,
    ).collect()
    score_bytes = build_reference_ppm(training, order)
    score_tokens = build_reference_token_model(training)
    assert len(rows) == len(edge_case_texts())
    for row in rows:
        actual = row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score
        assert actual == pytest.approx(
            (*score_tokens(row.text), score_bytes(row.text)), rel=1e-9
        )


def test_probabilities_sum_to_one_with_exclusion(spark):
    model = PpmModel.train(make_df("text string", ("abracadabra cab",)), order=2)
    ngrams = [
        (int.from_bytes(context + bytes([byte])),)
        for context in (b"ab", b"xa", b"xx")
        for byte in range(256)
    ]
    probs_df = model.weigh(make_df("unit bigint", *ngrams)).selectExpr(
        "unit div 256 AS context", "pow(10, weight) AS chance"
    )
    assert [
        total for _, total in probs_df.groupBy("context").sum("chance").collect()
    ] == pytest.approx([1, 1, 1])


def test_empty_input():
    assert score_documents(documents([]), documents([])).collect() == []


def test_job_matches_reference_on_sample_corpus(spark, sample_corpus):
    texts = dict(load_sample_texts(sample_corpus))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    score_tokens = build_reference_token_model(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = jobs.language_scores(spark, sample_corpus).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out
    )
    for row in rows:
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(score_tokens(texts[row.doc_id]))
    assert sum(row.bits_per_byte for row in rows if row.held_out) / len(held_out) < 3.5
