"""Score documents with a byte-level language model trained on the corpus, alongside a unigram baseline."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm.arrays import split_words, expand_lengths
from loadwright.llm.corpus import add_doc_key, select_with_results, workspace
from loadwright.llm.ppm import MAX_BROADCAST_GRAMS, PpmModel
from loadwright.llm.unit_sums import UnitSplitter

# Additive smoothing pseudocount, applied to every token and to one extra entry for all out-of-vocabulary tokens.
SMOOTHING = 0.5
# Words are never empty, so the end-of-text token cannot collide with one.
END_TOKEN = b""

# Approximate memory use of a word relative to a byte n-gram in a task's lookup table.
_WORD_SIZE_FACTOR = 4


def score_documents(
    docs: DataFrame,
    training_df: DataFrame,
    order: int = 5,
    max_broadcast: int = MAX_BROADCAST_GRAMS,
) -> DataFrame:
    """Add each document's log10 probability under two models trained on every ``text`` in ``training_df``.

    Both models lowercase A-Z, split words on ASCII whitespace and also predict an end-of-text token. ``score`` uses
    prediction by partial matching (PPM) with contexts of ``order`` bytes, and ``bits_per_byte`` is the implied code
    length. ``base_score`` uses smoothed unigram frequencies. ``n_tokens`` counts the words plus the end token,
    ``n_known`` those seen in training, and ``train_tokens`` all training tokens. ``max_broadcast`` affects only the
    execution plan.

    Null or empty texts consist of just the end token, and long texts are not truncated. Duplicate rows each count in
    training and get equal scores regardless of their ids. Results do not depend on row order. With no training rows,
    all bytes are equally likely. Empty input produces empty output. Input columns with the same names as the result
    columns are overwritten.
    """
    corpus = add_doc_key(docs)
    with workspace(docs.sparkSession) as store:
        unigram_scores = storage.materialize(
            _score_tokens(
                corpus, training_df, max_broadcast // _WORD_SIZE_FACTOR, store
            )
        )
    with workspace(docs.sparkSession) as store:
        ppm_scores = storage.materialize(
            PpmModel.train(training_df, order, store).score(
                corpus, store, max_broadcast
            )
        )
    scored_df = corpus.join(unigram_scores, "doc").join(ppm_scores, "doc")
    bits_per_byte = -F.col("score") * math.log2(10) / F.col("n_bytes")
    return select_with_results(
        scored_df,
        docs,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        bits_per_byte=bits_per_byte,
    )


def _score_tokens(
    corpus: DataFrame,
    training_df: DataFrame,
    max_broadcast: int,
    store: storage.Materializer,
) -> DataFrame:
    tokenizer = UnitSplitter(pa.binary(), _split_tokens)
    counts = store(tokenizer.count(training_df))
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    def log_prob(count: Column) -> Column:
        return F.log10(
            (count + SMOOTHING) / (total_tokens + SMOOTHING * (vocab_size + 1))
        )

    model = counts.withColumn("weight", log_prob(F.col("count")))
    sums = tokenizer.sum_weights(
        corpus,
        model,
        lambda df: df.withColumn("weight", log_prob(F.lit(0))),
        max_broadcast,
        store,
    )
    return sums.selectExpr(
        "doc",
        "n_units AS n_tokens",
        "n_known",
        f"{total_tokens}L AS train_tokens",
        "weight AS base_score",
    )


def _split_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    words = split_words(pc.ascii_lower(texts))
    doc_idx, _ = expand_lengths(words.value_lengths().to_numpy())
    tokens = pa.concat_arrays(
        [words.values.cast(pa.binary()), pa.array([END_TOKEN] * len(texts))]
    )
    yield np.concatenate([doc_idx, np.arange(len(texts))]), tokens
