"""Encode text to subword ids using a byte-level BPE tokenizer file.

The ids match those of the ``tokenizers`` library. Encoding is several times faster because each
distinct word in a batch is encoded only once, using ``tiktoken`` with the same vocabulary.
"""

import json
import os
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from clicksieve.errors import ConfigurationError
from clicksieve.llm.batches import MEBIBYTE, Ragged, lengths_to_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The dtype of token ids stored in binary columns between the steps of an operator.
STORED_ID_DTYPE = "<u2"

# Larger slices deduplicate more words, but a slice needs about twelve times its size in memory.
SLICE_BYTES = 6 * MEBIBYTE

# The pre-tokenizer regex that byte-level tokenizers apply before the BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The possible UTF-8 lead bytes of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# Longer words can overflow tiktoken's backtracking regex engine, so they fall back to tokenizers.
_MAX_FAST_WORD_LENGTH = 10_000


def _byte_alphabet() -> dict[int, int]:
    """Map each code point of a byte-level vocabulary to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and merged_ids == sorted(merged_ids)
        and len(model["vocab"]) + len(spec["added_tokens"])
        <= np.iinfo(STORED_ID_DTYPE).max
    )


class SplitTexts(NamedTuple):
    """Texts split into dictionary-encoded segments, each usually a space followed by a word.

    ``distinct`` holds the unique segments, and ``numbers`` holds each text's indices into them.
    """

    distinct: pa.Array
    numbers: Ragged


class SubwordTokenizer:
    """A tokenizer that is loaded once on the driver and can be broadcast to the executors.

    ``path`` defaults to ``byte_bpe_50k.json`` in the directory given by ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "give the path of a tokenizer file, or set TOKENIZER_DIR"
            )
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        self._definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        if not _is_plain_byte_bpe(spec):
            raise ConfigurationError(
                f"{path} is no plain byte-level BPE with 16-bit ids"
            )
        alphabet = _byte_alphabet()
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(alphabet).encode("latin-1")
            for token, token_id in spec["model"]["vocab"].items()
        } | {token_id: token.encode() for token, token_id in self._special.items()}
        self.spellings = [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))]

    def __len__(self) -> int:
        return len(self.spellings)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text without adding special tokens; a null text yields no ids."""
        return self.encode_split(self.split(texts))

    def split(self, texts: pa.Array) -> SplitTexts:
        """Split the texts before spaces that are guaranteed token boundaries."""
        content = Ragged.from_binary(texts.fill_null(""))
        is_boundary = self._safe_cuts(content.values)
        is_boundary[content.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(content.values, boundaries).to_binary().dictionary_encode()
        indices = words.indices.to_numpy().astype(np.intp)
        return SplitTexts(
            words.dictionary,
            Ragged(indices, np.searchsorted(boundaries, content.offsets)),
        )

    def encode_split(self, texts: SplitTexts) -> Ragged:
        """Encode texts that have already been split."""
        ids = self._encode_words(Ragged.from_binary(texts.distinct)).take(
            texts.numbers.values
        )
        return Ragged(ids.values, ids.offsets[texts.numbers.offsets])

    def _safe_cuts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of spaces followed by a visible character, which always start a token."""
        is_visible = np.ones(256, bool)
        is_visible[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._special)]
        ] = False
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[spaces] = is_visible.take(content[1:].take(spaces))
        return is_boundary

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words in long concatenated runs.

        A word that starts at a safe boundary encodes the same regardless of the preceding word.
        """
        can_concatenate = self._safe_cuts(words.values)[words.offsets[:-1]] & (
            words.lengths > 1
        )
        run_offsets = np.union1d(np.flatnonzero(~can_concatenate), [0, len(words)])
        max_word_lengths = Ragged(words.lengths, run_offsets).reduce(np.maximum)
        texts = (
            Ragged(words.values, words.offsets[run_offsets])
            .to_binary()
            .cast(pa.large_string())
        )
        encoded = [
            np.zeros(0, STORED_ID_DTYPE),
            *map(self._encode_run, texts.to_pylist(), max_word_lengths),
        ]
        ids = np.concatenate(encoded).astype(STORED_ID_DTYPE)
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._sizes.take(ids)), words.offsets),
        )

    def _encode_run(self, text: str, max_word_length: int) -> np.ndarray:
        if max_word_length > _MAX_FAST_WORD_LENGTH:
            return np.array(self._general.encode(text, add_special_tokens=False).ids)
        return self._fast.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.array([len(token_bytes) for token_bytes in self.spellings])

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        special_ids = set(self._special.values())
        ranks = {
            token: rank
            for rank, token in enumerate(self.spellings)
            if rank not in special_ids
        }
        return tiktoken.Encoding(
            "subwords",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )
