"""Batch BM25 search, pipelined over a term-partitioned inverted index.

Each term is assigned to a *stage* by document frequency, from rarest to most common. Queries (items) are grouped into
*bundles*, which hold their accumulated document scores. At each stage, a bundle is cogrouped with that stage's postings
for its terms and adds their contributions. Rare terms match few documents, so the accumulators stay sparse while they
are shuffled. They become dense only in the last stage, which selects the top k locally. Nothing is pruned before that.

Postings and accumulators are split into *blocks* of documents, so even the most frequent term is spread across all
tasks and a cogroup holds at most one block. Scores are integers, so they do not depend on summation order.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm import arrays
from loadwright.llm.corpus import fits_broadcast, validate_range, workspace
from loadwright.llm.inverted_index import extract_terms
from loadwright.operators.ordering import top_n_per_group

MAX_BLOCK_DOCUMENTS = 2**13
MAX_BUNDLE_QUERIES = 2**8
# Maximum document frequency per stage, as a fraction of all documents. A term is assigned to the first stage whose
# limit it does not exceed, or to an extra final stage if it exceeds them all.
STAGE_FRACTIONS = (1 / 256, 1 / 16)

# A block has one row per term, plus a header row with its document ids and lengths. The header uses this sentinel
# term, which cannot occur in any text.
_HEADER_TERM = ""
_INDEX_SCHEMA = "block bigint, term string, documents bigint, terms bigint, places binary, counts binary, ids array<bigint>"
_BUNDLE_SCHEMA = "block bigint, bundle bigint, ids array<bigint>, lengths binary, cells binary, scores binary"
_RESULT_SCHEMA = "item bigint, doc_id bigint, score bigint"
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


class Bm25Params(NamedTuple):
    """BM25 parameters: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50


class _ScoringConfig(NamedTuple):
    settings: Bm25Params
    documents: int
    terms: int
    bundle_items: int


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 50,
    params: Bm25Params = Bm25Params(),
    stage_shares: Sequence[float] = STAGE_FRACTIONS,
    bundle_items: int = MAX_BUNDLE_QUERIES,
    block_documents: int = MAX_BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the ``top`` documents with a positive BM25 score for each query in ``items``.

    The output columns are ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Text is tokenized on ASCII punctuation and whitespace, and A-Z match case-insensitively. Each distinct query term
    adds ``w * (10**9 * tf // (1000 * tf + k1_tenths * m))``, with ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
    ``m = 100 - b_percent + b_percent * n * N // L``. Here ``N`` is the number of documents with at least one term,
    ``L`` their total length in terms, ``n`` the document length, ``df`` the document frequency and ``tf`` the term
    frequency.

    Ties are broken by ascending ``doc_id``, nulls last. Null or empty documents and queries have no terms and match
    nothing, and long texts are not truncated. Every row is a separate document or query, including duplicate rows and
    rows with null or duplicate ids. Other columns are ignored. If either input is empty, the result is empty. The last
    three arguments affect only the execution plan.
    """
    validate_range("top", top, 1)
    validate_range("k1_tenths", params.k1_tenths, 0, 1000)
    validate_range("b_percent", params.b_percent, 0, 100)
    validate_range("bundle_items", bundle_items, 1, MAX_BUNDLE_QUERIES)
    validate_range("block_documents", block_documents, 1, MAX_BLOCK_DOCUMENTS)
    with workspace(docs.sparkSession) as store:
        queries = items.select(
            "item_id", F.array_distinct(extract_terms("text")).alias("terms")
        ).hint("rebalance")
        queries = store(queries.withColumn("item", F.monotonically_increasing_id()))
        query_terms = queries.selectExpr(
            "explode(terms) AS term",
            f"item div {bundle_items:d} AS bundle",
            f"item % {bundle_items:d} AS slot",
        )
        index = store(
            _build_index(docs, query_terms.select("term").distinct(), block_documents)
        )
        headers = index.where(F.col("term") == _HEADER_TERM)
        n_docs, n_terms = (
            total or 0
            for total in headers.agg(F.sum("documents"), F.sum("terms")).first()
        )
        routes = store(_route_terms(index, query_terms, n_docs, stage_shares))
        can_broadcast = fits_broadcast(
            routes, F.octet_length("term") + 8 * F.size("slots")
        )
        postings = index.join(F.broadcast(routes) if can_broadcast else routes, "term")

        scoring = _ScoringConfig(params, n_docs, n_terms, bundle_items)
        last_stage = len(stage_shares)
        bundles = postings.select("block", "bundle").distinct().join(headers, "block")
        bundles = bundles.selectExpr(
            "block",
            "bundle",
            "ids",
            "counts AS lengths",
            "X'' AS cells",
            "X'' AS scores",
        )
        for stage in range(last_stage):
            bundles = _cogroup_postings(bundles, postings, stage).applyInArrow(
                partial(_update_bundle_scores, scoring), _BUNDLE_SCHEMA
            )
        candidates_df = _cogroup_postings(bundles, postings, last_stage).applyInArrow(
            partial(_select_top_k, scoring, top), _RESULT_SCHEMA
        )
        ranked_df = top_n_per_group(
            candidates_df, ["item"], ["-score", "doc_id"], top
        ).join(queries, "item")
        return storage.materialize(
            ranked_df.select("item_id", "rank", "doc_id", "score")
        )


def _build_index(
    docs: DataFrame, vocabulary: DataFrame, block_documents: int
) -> DataFrame:
    """Build an inverted index per partition, restricted to the query vocabulary if it is small enough to broadcast."""
    vocabulary_broadcast = None
    if fits_broadcast(vocabulary, F.octet_length("term")):
        vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
            vocabulary.toArrow()["term"].combine_chunks()
        )
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.monotonically_increasing_id().alias("row"),
    )
    return texts.mapInArrow(
        partial(_index_batches, vocabulary_broadcast, block_documents), _INDEX_SCHEMA
    )


def _route_terms(
    index: DataFrame, query_terms: DataFrame, n_docs: int, stage_shares: Sequence[float]
) -> DataFrame:
    """Return one row per term and bundle with the matching query ``slots``, the IDF ``weight`` and the ``stage``."""
    doc_freq = F.sum("documents")
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * doc_freq + 1)))
    stage = sum(
        ((doc_freq > fraction * n_docs).cast("int") for fraction in stage_shares),
        F.lit(0),
    )
    term_stats = index.groupBy("term").agg(weight.alias("weight"), stage.alias("stage"))
    return (
        query_terms.groupBy("term", "bundle")
        .agg(F.collect_list("slot").alias("slots"))
        .join(term_stats, "term")
    )


def _cogroup_postings(bundles: DataFrame, postings: DataFrame, stage: int):
    stage_postings = postings.where(F.col("stage") == stage)
    stage_postings = stage_postings.selectExpr(
        "block AS in_block",
        "bundle AS for_bundle",
        "slots",
        "weight",
        "places",
        "counts",
    )
    return bundles.groupBy("block", "bundle").cogroup(
        stage_postings.groupBy("in_block", "for_bundle")
    )


def _index_batches(
    wanted: Broadcast | None, block_documents: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), block_documents):
            yield from _index_block(
                wanted, batch.slice(start, block_documents).sort_by("doc_id")
            )


def _index_block(
    wanted: Broadcast | None, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the header row and posting lists for a block sorted by document id.

    Each posting holds a document's position in the block and the term's frequency in that document.
    """
    data, offsets = arrays.concat_bytes(block["text"])
    normalized = arrays.to_binary_array(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8), offsets
    )
    words = arrays.split_words(normalized.view(pa.string()))
    encoded = words.values.dictionary_encode()
    doc_lengths = words.value_lengths().to_numpy()
    term_ids = encoded.indices.to_numpy()
    keys = term_ids.astype(np.int64) * len(block) + np.repeat(
        np.arange(len(block)), doc_lengths
    )
    if wanted:
        keys = keys[
            pc.is_in(encoded.dictionary, wanted.value).to_numpy(zero_copy_only=False)[
                term_ids
            ]
        ]
    keys, counts = np.unique(keys, return_counts=True)
    term_ids, doc_idx = np.divmod(keys, len(block))
    bounds = np.append(np.flatnonzero(arrays.changes(term_ids)), len(term_ids))

    def build_batch(
        terms: pa.Array,
        doc_idx: np.ndarray,
        counts: np.ndarray,
        bounds: np.ndarray,
        ids: list,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "block": pa.repeat(block["row"][0], len(terms)),
                "term": terms,
                "documents": np.diff(arrays.lengths_to_offsets(counts > 0)[bounds]),
                "terms": np.diff(arrays.lengths_to_offsets(counts)[bounds]),
                "places": arrays.to_binary_array(doc_idx.astype("<u2"), bounds),
                "counts": arrays.to_binary_array(counts.astype("<u4"), bounds),
                "ids": pa.array(ids, pa.list_(pa.int64())),
            }
        )

    ids = block["doc_id"].to_pylist()
    yield build_batch(
        pa.array([_HEADER_TERM]),
        np.arange(len(block)),
        doc_lengths,
        np.array([0, len(block)]),
        [ids],
    )
    yield build_batch(
        encoded.dictionary.take(term_ids[bounds[:-1]]),
        doc_idx,
        counts,
        bounds,
        [None] * (len(bounds) - 1),
    )


def _accumulate_scores(
    scoring: _ScoringConfig, bundle: pa.Table, postings: pa.Table
) -> np.ndarray:
    """Return the bundle's query-by-document score matrix with the contributions of ``postings`` added."""
    k1, b = scoring.settings
    doc_lengths = _unpack_arrays(bundle["lengths"], "<u4")[0].tolist()
    norms = np.array(
        [
            k1 * (100 - b + b * length * scoring.documents // scoring.terms)
            for length in doc_lengths
        ]
    )
    scores = np.zeros((scoring.bundle_items, len(doc_lengths)), np.int64)
    scores.put(
        _unpack_arrays(bundle["cells"], "<u4")[0],
        _unpack_arrays(bundle["scores"], "<i8")[0],
    )

    doc_idx, starts = _unpack_arrays(postings["places"], "<u2")
    tf = _unpack_arrays(postings["counts"], "<u4")[0].astype(np.int64)
    sizes = np.diff(starts)
    contributions = np.repeat(postings["weight"].to_numpy(), sizes) * (
        10**9 * tf // (1000 * tf + norms[doc_idx])
    )
    slots_by_term = postings["slots"].combine_chunks()
    order = np.argsort(slots_by_term.flatten().to_numpy())
    slots = slots_by_term.flatten().to_numpy()[order]
    terms = slots_by_term.value_parent_indices().to_numpy()[order]
    for start, stop in pairwise([*np.flatnonzero(arrays.changes(slots)), len(slots)]):
        term_idx, offset = arrays.expand_lengths(sizes[terms[start:stop]])
        posting_idx = starts[terms[start:stop]][term_idx] + offset
        np.add.at(
            scores[slots[start]], doc_idx[posting_idx], contributions[posting_idx]
        )
    return scores


def _update_bundle_scores(
    scoring: _ScoringConfig, bundle: pa.Table, postings: pa.Table
) -> pa.Table:
    scores = _accumulate_scores(scoring, bundle, postings).ravel()
    nonzero_idx = np.flatnonzero(scores)
    packed = {
        "cells": [nonzero_idx.astype("<u4").tobytes()],
        "scores": [scores[nonzero_idx].astype("<i8").tobytes()],
    }
    return pa.table(
        {name: packed.get(name, bundle[name]) for name in bundle.column_names}
    )


def _select_top_k(
    scoring: _ScoringConfig, top: int, bundle: pa.Table, postings: pa.Table
) -> pa.Table:
    """Select each query's top k documents in one block. The global top k is a subset of the per-block results."""
    scores = _accumulate_scores(scoring, bundle, postings)
    top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :top]
    slots, ranks = np.nonzero(np.take_along_axis(scores, top_idx, axis=1))
    doc_idx = top_idx[slots, ranks]
    return pa.table(
        {
            "item": bundle["bundle"][0].as_py() * scoring.bundle_items + slots,
            "doc_id": bundle["ids"][0].values.take(doc_idx),
            "score": scores[slots, doc_idx],
        }
    )


def _unpack_arrays(
    values: pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat ``dtype`` array and the element offset of each value."""
    data, offsets = arrays.concat_bytes(values.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
