"""A positional inverted index with phrase and proximity search, using only built-in Spark functions.

The index is partitioned by document: each task indexes its own texts, so building it needs no shuffle and even the
most frequent term's posting list is spread across all files.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.functions.expressions import with_pushdown_barrier
from loadwright.llm.corpus import join_lookup_with_size_check, fits_broadcast

# Sentinel appended to each text, so its position equals the word count. Real words are never empty.
END_OF_TEXT = ""

# Matches runs of ASCII alphanumerics and non-ASCII characters. Java matches enumerated characters faster than ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into index terms, lowercasing A-Z. Null text produces an empty array."""
    return F.transform(_extract_words(text), _lower_ascii)


def build_postings(corpus: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Build a posting (``term``, ``doc``, ``position``) for every word and ``END_OF_TEXT`` sentinel.

    Postings are clustered by term within each partition. If the queries are known in advance, pass their
    ``vocabulary`` so that other terms can be left out of the index.
    """
    words = corpus.select(
        "doc",
        F.posexplode(F.array_append(_extract_words("text"), END_OF_TEXT)).alias(
            "position", "word"
        ),
    )
    postings = words.select(
        _lower_ascii(F.col("word")).alias("term"), "doc", "position"
    )
    if vocabulary is not None:
        sentinel = corpus.sparkSession.range(1).select(F.lit(END_OF_TEXT).alias("term"))
        postings = _prefilter_postings(
            postings, vocabulary.select("term").union(sentinel), F.octet_length("term")
        )
    return postings.sortWithinPartitions(F.hash("term"))


def find_phrases(
    postings: DataFrame,
    phrases: DataFrame,
    materialize: storage.Materializer,
    slop: int = 0,
) -> DataFrame:
    """Find all matches of each ``phrase`` (an array of ``terms``) as ``doc``, ``start``, ``end`` and ``is_exact``.

    A match has the terms in order at distinct positions, with at most ``slop`` extra words between them in total.
    Only the shortest match is returned for each start position.

    Each posting list is shifted by its term's offset in the phrase, so a match is a ``base`` position near which every
    list has an entry. The rarest term generates candidate bases and the second rarest prunes them. Postings for the
    frequent terms are then read only for the remaining documents.
    """
    query_terms = phrases.select(
        "phrase",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    with_counts = join_lookup_with_size_check(
        query_terms, materialize(postings.groupBy("term").count()), "term"
    )
    rarity_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    query_terms = materialize(
        with_counts.withColumn("rarity", F.row_number().over(rarity_window))
    )
    maybe_broadcast = (
        F.broadcast
        if fits_broadcast(query_terms, F.octet_length("term"))
        else lambda df: df
    )

    rarest_postings = postings.join(
        maybe_broadcast(query_terms.where("rarity = 1")), "term"
    ).where("position >= offset")
    candidates = rarest_postings.selectExpr(
        "doc", "phrase", "length", "position - offset AS base"
    )
    pruned = _intersect_postings(
        candidates,
        query_terms.where("rarity = least(2, length)"),
        postings,
        slop,
        maybe_broadcast,
        "left_semi",
    )
    candidates = materialize(pruned.select(*candidates.columns))
    term_hits = _intersect_postings(
        candidates,
        query_terms,
        _prefilter_postings(postings, candidates.select("doc"), F.lit(8)),
        slop,
        maybe_broadcast,
        "inner",
    )
    entries = term_hits.groupBy(*candidates.columns).agg(
        F.collect_list(F.struct("offset", "position")).alias("entries")
    )
    starts = F.explode(
        F.filter("entries", lambda entry: entry["offset"] == 0)["position"]
    ).alias("start")
    spans = (
        entries.where("size(entries) >= length")
        .select("*", starts)
        .withColumn("end", with_pushdown_barrier(_earliest_match_end()))
    )
    matches = spans.where(F.col("end") - F.col("start") <= F.col("length") + slop)
    shortest_matches = matches.groupBy("doc", "phrase", "length", "start").agg(
        F.min("end").alias("end")
    )
    return shortest_matches.withColumn("is_exact", F.expr("end - start = length")).drop(
        "length"
    )


def _intersect_postings(
    candidates: DataFrame,
    query_terms: DataFrame,
    postings: DataFrame,
    slop: int,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
    how: str,
) -> DataFrame:
    """Join each candidate to the postings within ``slop`` of its terms' expected positions.

    This is a binned range join: positions are grouped into small bins that form part of the equi-join key.
    """
    expected_pos = F.col("base") + F.col("offset")
    bin_size = 8 * slop + 1
    bins = F.sequence(
        F.floor((expected_pos - slop) / bin_size),
        F.floor((expected_pos + slop) / bin_size),
    )
    probes = candidates.join(
        maybe_broadcast(query_terms.select("phrase", "offset", "term")), "phrase"
    ).withColumn("cell", F.explode(bins))
    term_postings = postings.join(
        maybe_broadcast(query_terms.select("term")), "term", "left_semi"
    )
    term_postings = term_postings.selectExpr(
        "doc AS own_doc", "term AS own_term", "position"
    )
    join_condition = F.expr(
        f"doc = own_doc AND term = own_term AND cell = position div {bin_size:d}"
    )
    return probes.join(
        term_postings,
        join_condition & (F.abs(F.col("position") - expected_pos) <= slop),
        how,
    )


def _earliest_match_end() -> Column:
    """Greedily match terms to their earliest remaining ``entries``; return the end position, or null if incomplete."""

    def match_entry(state: Column, entry: Column) -> Column:
        is_next_term = (entry["offset"] == state["offset"]) & (
            entry["position"] >= state["position"]
        )
        return F.when(
            is_next_term, advance_state(entry["offset"], entry["position"])
        ).otherwise(state)

    def advance_state(offset: Column, position: Column) -> Column:
        return F.struct((offset + 1).alias("offset"), (position + 1).alias("position"))

    def get_match_end(state: Column) -> Column:
        return F.when(state["offset"] == F.col("length"), state["position"])

    return F.aggregate(
        F.sort_array("entries"),
        advance_state(F.lit(0), F.col("start")),
        match_entry,
        get_match_end,
    )


def _prefilter_postings(
    postings: DataFrame, keys: DataFrame, key_bytes: Column
) -> DataFrame:
    """Filter postings during the scan with a broadcast semi join if ``keys`` fit. Otherwise later joins filter them."""
    keys = keys.distinct()
    return (
        postings.join(F.broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys, key_bytes)
        else postings
    )


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def _lower_ascii(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only correct for pure ASCII words."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )
