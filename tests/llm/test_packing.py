import os
import zlib
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadwright.llm import jobs
from loadwright.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    shortest_pack_first,
)
from loadwright.llm.tokens import BatchTokenizer
from tests.llm.corpora import documents, edge_case_texts, load_sample_texts
from tests.support import assert_same_multiset, make_df

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    " ",
    " ",
    "\x85",
    "a",
    "the",
    "é",
    "'s",
    "'",
    "1",
    ".",
    "😀",
    "<|endoftext|>",
]
TEXT_PART_STRATEGY = st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x24F)


def definition(name=jobs.TOKENIZER_NAME):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_NAME, "word_bpe_49k.json"])
def both_tokenizers(request):
    return Tokenizer.from_str(definition(request.param)), BatchTokenizer(
        definition(request.param)
    )


def reconstruct_sequences(chunks, capacity):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return sequence_lengths


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(TEXT_PART_STRATEGY, max_size=12).map("".join), min_size=1, max_size=6
    )
)
def test_word_level_encoding_matches_full_text_encoding(both_tokenizers, texts):
    reference_tokenizer, batch_tokenizer = both_tokenizers
    encoded = batch_tokenizer.encode(
        [pa.array(texts[:1]), pa.array([None, *texts[1:]], pa.string())]
    )
    actual = [
        text_ids.tolist()
        for ids, offsets in encoded
        for text_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids
        for text in [texts[0], "", *texts[1:]]
    ]


def test_assigns_chunks_to_shortest_packs_first():
    assert shortest_pack_first({7: 2, 6: 1, 3: 2, 1: 1}, 10) == {
        (7, 3): 1,
        (6, 3): 1,
        (7, 1): 1,
    }
    assert shortest_pack_first({3: 10**12 + 1}, 10) == {
        (3, 3, 3): (10**12 + 1) // 3,
        (3, 3): 1,
    }


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**6)))
def test_packs_each_chunk_once_with_bounded_pattern_count(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern, count in patterns.items():
        assert sum(pattern) <= 32
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


@pytest.mark.parametrize("texts", [edge_case_texts(), []], ids=["odd", "empty"])
def test_documents_round_trip_through_packed_sequences(ids_of, texts):
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(texts), jobs.get_tokenizer_path(), 128), 128
    )
    sequences = {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df, 128, padding_id=-1).collect()
    }
    chunks = packed_df.orderBy("start").collect()
    restored = defaultdict(list)
    for chunk in chunks:
        restored[chunk.doc, chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    assert_same_multiset(
        [(doc_id, ids) for (_, doc_id), ids in restored.items()],
        [(doc_id, ids_of(text)) for doc_id, text in texts],
    )
    assert all(
        sequences[seq_id][size:] == [-1] * (128 - size)
        for seq_id, size in reconstruct_sequences(chunks, 128).items()
    )


def test_job_on_sample_corpus(spark, sample_corpus, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text) for doc_id, text in load_sample_texts(sample_corpus)
    }
    chunks = jobs.packed_pieces(spark, sample_corpus).collect()
    for chunk in chunks:
        expected_ids = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[chunk.doc_id]),
        )
    sequence_lengths = reconstruct_sequences(chunks, 1024)
    assert (
        sequence_lengths.total()
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 1024 * len(sequence_lengths)
    )


def test_sequences_match_sequential_reference_packer():
    lengths = np.random.default_rng(3).integers(1, 33, 700).tolist() + [5] * 90
    packs = []
    for length, group in groupby(sorted(lengths, reverse=True)):
        new_pack = None
        for _ in group:
            pack = new_pack or min(
                packs, key=lambda candidate: (sum(candidate), candidate), default=None
            )
            if pack is None or sum(pack) + length > 32:
                pack = new_pack = []
                packs.append(pack)
            pack.append(length)
    chunks_df = make_df(
        "doc bigint, start bigint, length bigint",
        *((doc, 0, size) for doc, size in enumerate(lengths))
    )
    sequences = defaultdict(list)
    for chunk in pack_chunks(chunks_df, 32).orderBy("offset").collect():
        assert chunk.offset == sum(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id].append(chunk.length)
    assert sorted(sequences.values()) == sorted(packs)
