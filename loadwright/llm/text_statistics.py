"""Per-document text statistics used by the quality rules."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadwright.llm.arrays import (
    SLICE_BYTES,
    Batches,
    concat_bytes,
    slice_batches,
    split_words,
    expand_lengths,
)

SYMBOLS = b"#*$%&|<>"

# RE2 patterns for word classes that are rare in prose.
WORD_CLASS_PATTERNS = {
    "n_symbol_words": f"[{SYMBOLS.decode()}]",
    "n_letterless_words": r"^[^\pL\pN]+$",
    "n_capital_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "n_noisy_words": r"[\pP\pS][\pP\pS]",
}

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    *WORD_CLASS_PATTERNS,
)


def text_statistics(corpus: DataFrame) -> DataFrame:
    """Return ``doc``, ``doc_id`` and the ``STATISTIC_COLUMNS`` of each full text, in one pass without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_lines`` the non-blank lines,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words that belong
    to a trigram occurring more than once in the text.
    """
    schema = corpus.select("doc", "doc_id").schema.toDDL() + "".join(
        f", {name} bigint" for name in STATISTIC_COLUMNS
    )
    return corpus.select("doc", "doc_id", "text").mapInArrow(
        _compute_batch_statistics, schema
    )


def _compute_batch_statistics(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES // 2):
        counts = _count_words(batch["text"]) | _count_lines(batch["text"])
        ids = {"doc": batch["doc"], "doc_id": batch["doc_id"]}
        yield pa.record_batch(
            ids | {name: counts[name].astype(np.int64) for name in STATISTIC_COLUMNS}
        )


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word statistics per text, using dictionary encoding to evaluate each distinct word only once."""
    words = split_words(texts)
    lengths = words.value_lengths().to_numpy()
    text_indices, positions = expand_lengths(lengths)
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    data, offsets = concat_bytes(encoded.dictionary)
    word_stats = {
        "word_chars": np.add.reduceat(data & 0xC0 != 0x80, offsets[:-1]),
        "n_symbols": np.add.reduceat(
            np.isin(np.arange(256), list(SYMBOLS))[data], offsets[:-1]
        ),
        **{
            name: np.asarray(pc.match_substring_regex(encoded.dictionary, pattern))
            for name, pattern in WORD_CLASS_PATTERNS.items()
        },
    }
    counts = {
        name: np.bincount(text_indices, values[word_ids], len(texts))
        for name, values in word_stats.items()
    }
    is_repeated = _repeated_trigram_mask(
        word_ids, text_indices, np.flatnonzero(positions + 3 <= lengths[text_indices])
    )
    return counts | {
        "n_words": lengths,
        "n_repeat_words": np.bincount(text_indices[is_repeated], minlength=len(texts)),
    }


def _repeated_trigram_mask(
    word_ids: np.ndarray, text_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in trigrams that repeat within their text.

    Candidate start positions are grouped by prefix, one word at a time, and dropped once their prefix is unique.
    """
    group_ids = text_indices[starts]
    for offset in range(3):
        group_ids, _ = pd.factorize(
            group_ids * len(word_ids) + word_ids[starts + offset]
        )
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        group_ids = group_ids[is_repeated]
        starts = starts[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_counts, distinct_counts = np.zeros((2, len(texts)), np.int64)
    for index, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        line_counts[index], distinct_counts[index] = len(lines), len(set(lines))
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}
