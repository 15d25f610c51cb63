"""Batch tokenization of texts using a ``tokenizers`` definition file."""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from loadwright.llm.arrays import to_binary_array, concat_bytes, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 64
# Rank-based BPE merging can take quadratic time in the length of a word.
_MAX_RANKED_CHARACTERS = 4096
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_VISIBLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
# UTF-8 lead bytes of the characters U+00C0 to U+07FF, none of which is whitespace.
_IS_VISIBLE_LEAD_BYTE = (np.arange(256) >= 0xC3) & (np.arange(256) <= 0xDF)

# The pre-tokenization pattern that every byte-level tokenizer applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies represent the unprintable bytes, in order, as the characters starting at U+0100.
_UNPRINTABLE_BYTE_MAP = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if byte <= 32 or 127 <= byte <= 160 or byte == 173
        ),
        256,
    )
)


class BatchTokenizer:
    """Produces exactly the same token ids as encoding each full text, without adding special tokens.

    A plain byte-level tokenizer never merges whitespace with the preceding visible character. For such tokenizers,
    texts are split at these boundaries and each distinct word is encoded once, which is several times faster.
    Latin-script words, whose character classes are the same in all Unicode versions, are encoded with the same merges
    by the faster ``tiktoken``.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            self._byte_lengths() if self._is_plain_byte_level() else None
        )
        self._ranked = (
            None
            if self._token_bytes is None
            else _to_tiktoken_encoding(json.loads(tokenizer_json)["model"])
        )
        added_patterns = (
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._unusual = re.compile("|".join([r"[^\x00-\u024F]", *added_patterns]))

    def encode(
        self, slices: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a flat array of token ids and the per-text offsets for each slice. Null texts are treated as empty."""
        if self._token_bytes is None:
            yield from (self._call(texts.fill_null("").to_pylist()) for texts in slices)
            return
        pretokenized = [_pretokenize(texts) for texts in slices]
        encoded = (
            pa.chunked_array([words for words, _ in pretokenized], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        word_token_ids = self._encode_words(encoded.dictionary)
        start = 0
        for words, text_offsets in pretokenized:
            ids, byte_offsets = concat_bytes(
                word_token_ids.take(encoded.indices.slice(start, len(words)))
            )
            yield ids.view(ID_TYPE), byte_offsets[text_offsets] // ID_TYPE.itemsize
            start += len(words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks joined at safe boundaries, then split the ids per word using token byte lengths."""
        data, offsets = concat_bytes(words)
        is_joined = np.append(_is_safe_boundary(data, offsets[:-1]), False)
        is_joined[::_WORDS_PER_CALL] = False
        buffer = data.tobytes()
        ids, _ = self._call(
            buffer[start:end].decode() for start, end in pairwise(offsets[~is_joined])
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _call(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [np.array(self._ids(text), ID_TYPE) for text in texts]
        return np.concatenate([np.zeros(0, ID_TYPE), *id_arrays]), lengths_to_offsets(
            np.fromiter(map(len, id_arrays), np.int64)
        )

    def _ids(self, text: str) -> list[int]:
        if (
            self._ranked is None
            or len(text) > _MAX_RANKED_CHARACTERS
            or self._unusual.search(text)
        ):
            return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return self._ranked.encode_ordinary(text)

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                self._tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and not any(
                token.lstrip or token.rstrip or token.content.split() != [token.content]
                for token in added_tokens
            )
        )

    def _byte_lengths(self) -> np.ndarray:
        """Return each token's byte length: one byte per character, or the UTF-8 length for added tokens."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths


def _to_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Convert the model to an equivalent ``tiktoken`` encoding.

    Return None unless the model is plain BPE whose ids are the bytes followed by the merges in order.
    """
    if (
        not model.get("merges")
        or model.get("dropout")
        or model.get("end_of_word_suffix")
    ):
        return None
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    tokens = (
        (token, rank) for token, rank in model["vocab"].items() if rank <= merge_ids[-1]
    )
    ranks = {
        token.translate(_UNPRINTABLE_BYTE_MAP).encode("latin-1"): rank
        for token, rank in tokens
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at every safe boundary and return the words and each text's offset into them."""
    data, offsets = concat_bytes(texts)
    spaces = np.flatnonzero(data <= 0x20)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[spaces[_is_safe_boundary(data, spaces)]] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _is_safe_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position holds ASCII whitespace preceded by a known non-whitespace character."""
    prev_byte, second_prev_byte = (
        data.take(positions - lag, mode="clip") for lag in (1, 2)
    )
    return (
        (positions >= 2)
        & _IS_SPACE[data[positions]]
        & (_IS_VISIBLE[prev_byte] | _IS_VISIBLE_LEAD_BYTE[second_prev_byte])
    )
