"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm.corpus import (
    join_with_size_check,
    merge_spans,
    add_doc_key,
    validate_range,
    collect_spans_per_document,
    select_with_results,
    workspace,
)
from loadwright.llm.inverted_index import (
    END_OF_TEXT,
    build_postings,
    find_phrases,
    extract_terms,
)

_EXACT = ("hits", "n_hit", "item_ids")
_NEAR = ("near_hits", "n_near", "near_item_ids")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Annotate documents with matches of ``window``-word n-grams from ``benchmark`` items (``item_id``, ``text``).

    An item shorter than ``window`` is treated as a single n-gram. Text is split on ASCII punctuation and whitespace,
    and matching is case-insensitive for A-Z. Adds ``n_words``; ``hits``, the matched word spans as ``start`` and
    exclusive ``end``; their total length ``n_hit``; the sorted ``item_ids``; and ``contaminated``. ``near_hits``,
    ``n_near`` and ``near_item_ids`` are the equivalents when a match may contain up to ``slop`` extra words.

    Null and empty texts in either input have no words and never match; long texts are not truncated. All overlapping
    matches count, as do all items that share an n-gram. Duplicate items count once, an item with a null id matches but
    is not listed, and duplicate documents each get a result. An empty benchmark produces no matches, and empty ``docs``
    produce an empty result. Input columns with the same names as the result columns are overwritten.
    """
    corpus = add_doc_key(docs)
    annotated = corpus.join(
        _search_benchmark_phrases(corpus, benchmark, window, slop), "doc"
    )
    return select_with_results(
        annotated, docs, "n_words", *_EXACT, *_NEAR, contaminated=F.col("n_hit") > 0
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents with an exact or near match (see ``find_contamination``), preserving all input columns."""
    corpus = add_doc_key(docs)
    contaminated = (
        _search_benchmark_phrases(corpus, benchmark, window, slop)
        .where("n_near > 0")
        .select("doc")
    )
    return select_with_results(
        join_with_size_check(corpus, contaminated, "left_anti"), docs
    )


def _search_benchmark_phrases(
    corpus: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    validate_range("window", window, 1)
    validate_range("slop", slop, 0)
    items = benchmark.select("item_id", extract_terms("text").alias("words"))
    ngrams = items.select(
        "item_id", F.explode(_sliding_windows(F.col("words"), window)).alias("terms")
    )
    distinct_ngrams = ngrams.select("terms").distinct().sortWithinPartitions("terms")
    with workspace(corpus.sparkSession) as materialize:
        phrases = materialize(
            distinct_ngrams.withColumn("phrase", F.monotonically_increasing_id())
        )
        postings = materialize(
            build_postings(corpus, phrases.select(F.explode("terms").alias("term")))
        )
        doc_lengths = postings.where(F.col("term") == END_OF_TEXT).selectExpr(
            "doc", "CAST(position AS bigint) AS n_words"
        )
        matches = materialize(find_phrases(postings, phrases, materialize, slop))

        phrase_items = materialize(
            phrases.join(ngrams.distinct(), "terms").select("phrase", "item_id")
        )
        exact_hits = materialize(
            _summarize_matches(matches.where("is_exact"), phrase_items)
        )
        near_hits = (
            _summarize_matches(matches, phrase_items) if slop else exact_hits
        ).toDF("doc", *_NEAR)
        report = doc_lengths.join(exact_hits.toDF("doc", *_EXACT), "doc", "left").join(
            near_hits, "doc", "left"
        )
        defaults = zip(
            (*_EXACT, *_NEAR), [F.array(), F.lit(0), F.array()] * 2, strict=True
        )
        return storage.materialize(
            report.withColumns(
                {name: F.coalesce(name, default) for name, default in defaults}
            )
        )


def _summarize_matches(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    """Aggregate matches per ``doc`` into merged word spans, their total length and the matching item ids."""
    matched_items = (
        matches.select("doc", "phrase").distinct().join(phrase_items, "phrase")
    )
    items_per_doc = matched_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    word_count = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        collect_spans_per_document(merge_spans(matches))
        .withColumn("words", word_count)
        .join(items_per_doc, "doc")
    )


def _sliding_windows(words: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.when(
        F.size(words) > 0,
        F.transform(starts, lambda start: F.slice(words, start, size)),
    )
