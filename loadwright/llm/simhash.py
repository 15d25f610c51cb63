"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a trie-based self-join."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm import arrays
from loadwright.llm.components import connected_components
from loadwright.llm.corpus import (
    join_with_size_check,
    add_doc_key,
    validate_range,
    select_with_results,
    workspace,
)
from loadwright.llm.hamming_trie import (
    FINGERPRINT_BITS,
    MAX_PAIR_SIZE,
    link_similar_fingerprints,
)
from loadwright.operators.joins import join_lookup, with_group_aggregates

SHINGLE_SEED = 42


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_pair_size: int = MAX_PAIR_SIZE,
) -> DataFrame:
    """Add each document's ``fingerprint``, its near-duplicate group as ``component_id``, and an ``is_first`` flag.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the text's shingles, counting repeats
    and with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a single shingle. Fingerprints within
    Hamming distance ``max_distance`` are linked, and each connected component is a group identified by its minimum
    ``doc_id``. ``max_pair_size`` affects only the execution plan.

    Null or empty texts have fingerprint 0 and are linked like any other, and long texts are not truncated. A tied vote
    leaves the bit unset. Duplicate rows share a group, and exactly one row per group is marked ``is_first``. Null ids
    never identify a group, so a group with only null ids has a null ``component_id``. Empty input produces empty
    output. Input columns with the same names as the result columns are overwritten.
    """
    corpus = add_doc_key(docs)
    grouped_df = corpus.join(
        _find_duplicate_groups(corpus, shingle_words, max_distance, max_pair_size),
        "doc",
    )
    return select_with_results(
        grouped_df, docs, "fingerprint", "component_id", "is_first"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first document of each group found by ``group_near_duplicates``, preserving all input columns."""
    corpus = add_doc_key(docs)
    duplicates_df = _find_duplicate_groups(
        corpus, shingle_words, max_distance, MAX_PAIR_SIZE
    ).where("NOT is_first")
    return select_with_results(
        join_with_size_check(corpus, duplicates_df.select("doc"), "left_anti"), docs
    )


def _find_duplicate_groups(
    corpus: DataFrame, shingle_words: int, max_distance: int, max_pair_size: int
) -> DataFrame:
    validate_range("shingle_words", shingle_words, 1)
    texts = corpus.select("doc", F.col("doc_id").cast("bigint"), "text")
    with workspace(corpus.sparkSession) as store:
        fingerprints_df = store(
            texts.mapInArrow(
                partial(_compute_fingerprints, shingle_words),
                "doc bigint, doc_id bigint, fingerprint bigint",
            )
        )
        edges_df = link_similar_fingerprints(
            fingerprints_df.select("fingerprint").distinct(),
            max_distance,
            store,
            max_pair_size,
        )
        components_df = join_lookup(
            fingerprints_df,
            connected_components(edges_df, store),
            {"node": "fingerprint"},
        )
        components_df = components_df.withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        grouped_df = with_group_aggregates(
            components_df,
            ["root"],
            {"component_id": F.min("doc_id"), "first": F.min("doc")},
        )
        return storage.materialize(
            grouped_df.selectExpr(
                "doc", "fingerprint", "component_id", "doc = first AS is_first"
            )
        )


def _compute_fingerprints(
    shingle_words: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, arrays.SLICE_BYTES // 4):
        words = arrays.split_words(pc.ascii_lower(batch["text"]))
        word_counts = words.value_lengths().to_numpy()
        shingle_counts = np.maximum(
            word_counts - shingle_words + 1, np.minimum(word_counts, 1)
        )
        doc_idx, start = arrays.expand_lengths(shingle_counts)
        shingles = arrays.extract_phrases(
            words,
            doc_idx,
            start,
            np.minimum(start + shingle_words, word_counts[doc_idx]),
        )
        fingerprints = _majority_bits(
            arrays.xxh64(shingles, SHINGLE_SEED), shingle_counts
        )
        yield batch.select(["doc", "doc_id"]).append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )


def _majority_bits(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """For each consecutive group of hashes, return the bits that are set in more than half of the group."""
    fingerprints = np.zeros(len(group_sizes), np.uint64)
    nonempty_idx = np.flatnonzero(group_sizes)
    starts = arrays.lengths_to_offsets(group_sizes)[nonempty_idx]
    for bit in range(FINGERPRINT_BITS):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[nonempty_idx[2 * votes > group_sizes[nonempty_idx]]] |= np.uint64(
            1 << bit
        )
    return fingerprints
