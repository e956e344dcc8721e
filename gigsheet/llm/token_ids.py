"""Encodes text to the same ids as the ``tokenizers`` library, using a fast path where possible."""

import json
import re
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from gigsheet.llm.arrays import (
    get_bytes_and_offsets,
    encode_by_segment,
    lengths_to_offsets,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Larger chunks have a higher share of duplicate words, which only need to be encoded once.
TOKENIZE_CHUNK_BYTES = 8 << 20

# The regex that a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern's lookahead causes a stack overflow in tiktoken on very long whitespace runs.
_SAFE_LENGTH = 100_000
_LONG_WHITESPACE_RUN = re.compile(rf"(?<!\s)\s{{{_SAFE_LENGTH}}}")
_ID_LIST_TYPE = pa.list_(pa.uint32())


def _is_plain_special(token: dict) -> bool:
    """Return whether an added token is special, has no spaces and always matches literally."""
    has_match_options = any(map(token.get, ("lstrip", "rstrip", "single_word")))
    return token["special"] and not has_match_options and " " not in token["content"]


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer.get("add_prefix_space"), pre_tokenizer.get("use_regex", True))
        != (False, True)
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
        or not all(map(_is_plain_special, config["added_tokens"]))
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    # The vocabulary stores printable bytes as is and remaps the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, 0x100))
    return {
        token.translate(to_latin1).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id < 256 + len(merge_ids)
    }


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space that follows a one- or two-byte non-whitespace character.

    ``_PRETOKENIZE_PATTERN`` always splits at these positions.
    """
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & ends_visible_char[:-1]
    return is_boundary


class Vocabulary:
    """A serializable wrapper around a ``tokenizers`` JSON file that can be sent to executors.

    As in that library, special token strings in the input are encoded as their special ids. With
    ``specials_as_text`` they are treated as ordinary text, so documents cannot inject a separator.
    """

    def __init__(self, content: bytes, end_id: int, specials_as_text: bool = False):
        self._content = content
        self._end_id = end_id
        self._specials_as_text = specials_as_text
        config = json.loads(content)
        self._ranks = _byte_ranks(config)
        added_tokens = [] if specials_as_text else config["added_tokens"]
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        ids = (self._ranks or self._tokenizer().get_vocab()).values()
        self.size = max(end_id, *ids, *self._special_ids.values()) + 1
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes texts to a flat array of token ids and per-text offsets.

        The end id is appended to each text. Texts must be valid UTF-8; nulls are treated as empty.
        """
        encode = self._word_encoder() if self._ranks else self._text_encoder()

        def encode_with_end_id(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            id_lists = encode(texts.fill_null(""))
            ids = id_lists.values.to_numpy().astype(self.id_type)
            offsets = id_lists.offsets.to_numpy()
            return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
                len(offsets)
            )

        return encode_with_end_id

    def _text_encoder(self) -> Callable[[pa.Array], pa.Array]:
        encode = partial(self._tokenizer().encode, add_special_tokens=False)
        return lambda texts: pa.array(
            (encode(text).ids for text in texts.to_pylist()), _ID_LIST_TYPE
        )

    def _word_encoder(self) -> Callable[[pa.Array], pa.Array]:
        fast_encoder = tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        special_ids = {
            token.encode(): token_id for token, token_id in self._special_ids.items()
        }
        vocab = self._ranks | special_ids
        token_lengths = np.zeros(self.size, np.int64)
        token_lengths[list(vocab.values())] = list(map(len, vocab))
        specials_pattern = b"|".join(
            map(re.escape, sorted(special_ids, key=len, reverse=True))
        )
        split_at_specials = re.compile(b"(%b)" % (specials_pattern or b"(?!)")).split

        def encode_part(part: bytes) -> np.ndarray:
            if part in special_ids:
                return np.array([special_ids[part]], np.uint32)
            text = part.decode()
            if len(text) < _SAFE_LENGTH or not _LONG_WHITESPACE_RUN.search(text):
                return fast_encoder.encode_to_numpy(text, disallowed_special=())
            return np.array(
                self._tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
            )

        def encode_words(
            data: np.ndarray, offsets: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            # Tokens never cross a word boundary, so words joined at one can share an encoder call.
            split_offsets = [0, *offsets[~_word_boundary_mask(data)[offsets]].tolist()]
            parts = (
                split_at_specials(data[start:end].tobytes())
                for start, end in pairwise(split_offsets)
            )
            ids = np.concatenate(list(map(encode_part, chain.from_iterable(parts))))
            return ids.astype(self.id_type), np.searchsorted(
                lengths_to_offsets(token_lengths[ids]), offsets
            )

        def encode(texts: pa.Array) -> pa.Array:
            data, offsets = get_bytes_and_offsets(texts)
            return encode_by_segment(
                data, offsets, _word_boundary_mask(data), encode_words
            )

        return encode
