"""Tokenization from a ``tokenizers`` definition, cached so that each distinct word is encoded only once."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cashtide.llm.memo import ChunkCache
from cashtide.llm.text import Texts
from cashtide.llm.workers import kept_for_stage

_CHUNK_BATCH_SIZE = 2048

# Tokenizer pipeline steps that process both sides of each ``_find_word_boundaries`` boundary independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_WORD_LOCAL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False},
]
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Byte classes, one bit each: whitespace, possible start of whitespace, ASCII alphanumerics and punctuation.
_BYTE_CLASSES = (
    b" \t\n\r",
    bytes(range(ord(" ") + 1)) + _UNICODE_SPACE_LEAD_BYTES,
    (ascii_letters + digits).encode(),
    punctuation.encode(),
)
_CLASS_BITS = bytes(
    sum((byte in members) << bit for bit, members in enumerate(_BYTE_CLASSES))
    for byte in range(256)
)
# Latin and Cyrillic letters, which the steps above transform independently of the adjacent letters.
_PLAIN_LETTERS = [
    letter
    for letter in map(chr, [*range(0x250), *range(0x400, 0x500)])
    if letter.isalpha()
]


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as token ids and appends ``end_id`` to each.

    The definition is serialized with the tasks, so executors do not need the tokenizer file. No other special tokens
    are added, and special token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Encoder":
        """Load an encoder from a ``tokenizer.json`` file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts, returning the concatenated little-endian 32-bit token ids and the per-text offsets."""
        cache, split_words = _load_tokenizer(self.definition)
        buffer = Texts.of(texts, after=b"")
        encoded_chunks, chunk_offsets = cache.apply(
            buffer,
            (
                _find_word_boundaries(buffer)
                if split_words
                else np.zeros(len(buffer.data), bool)
            ),
        )
        offsets = encoded_chunks.offsets.to_numpy()[chunk_offsets]
        token_ids = np.insert(
            encoded_chunks.values.to_numpy(), offsets[1:], self.end_id
        )
        return token_ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))


@kept_for_stage
def _load_tokenizer(definition: str) -> tuple[ChunkCache, bool]:
    """Return the worker's tokenizer wrapped in a chunk cache, and whether its input can be split into words."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    split_words = _supports_word_splitting(json.loads(definition))
    encode = (
        _make_word_encoder(tokenizer)
        if split_words
        else partial(_encode_chunks, tokenizer)
    )
    return ChunkCache(encode, pa.list_(pa.uint32())), split_words


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> list[list[int]]:
    batches = (
        chunks[start : start + _CHUNK_BATCH_SIZE]
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    )
    return [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Build a variant of :func:`_encode_chunks` that passes words of plain letters directly to the tokenizer's model.

    Normalization and pre-tokenization cost three times as much as the merge step. Pre-tokenization never splits these
    words, so each letter's transformed form is computed once and reused.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = "".join(
        letter
        for letter in _PLAIN_LETTERS
        if len(pre_tokenize(f" {letter}{letter}")) == 1
    )
    char_map = {
        ord(character): "".join(pre_tokenize(character)) for character in f" {letters}"
    }
    is_plain = re.compile(f" ?[{letters}]+" if letters else "").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode(chunks: list[str]) -> list[list[int]]:
        fast_path_ids = [
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_plain(word)
                else None
            )
            for word in chunks
        ]
        fallback_ids = iter(
            _encode_chunks(
                tokenizer,
                [chunk for chunk, ids in zip(chunks, fast_path_ids) if ids is None],
            )
        )
        return [next(fallback_ids) if ids is None else ids for ids in fast_path_ids]

    return encode


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether encoding word by word is known to give the same ids. If not, texts must be encoded whole."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def matches_any(step: dict, patterns: list[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in pattern.items())
            for pattern in patterns
        )

    splitter, *remaining_steps = get_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    allowed_steps = (
        [*_WORD_LOCAL_STEPS, _COLLAPSE_WHITESPACE_STEP]
        if splitter.get("type") == "Split"
        else _WORD_LOCAL_STEPS
    )
    return (
        matches_any(splitter, _WORD_SPLITTERS)
        and all(
            matches_any(step, allowed_steps)
            for step in get_steps(definition["normalizer"], "normalizers")
            + remaining_steps
        )
        and all(token["special"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return a mask of the bytes before which both word splitters always split, regardless of context.

    These are the last whitespace byte before a word, the word's first byte (unless it follows a space, which belongs
    to the word), and ASCII punctuation after an ASCII letter or digit.
    """
    class_bits = np.frombuffer(texts.data.tobytes().translate(_CLASS_BITS), np.uint8)
    is_space, maybe_space, is_alnum, is_punct = (
        class_bits & 1 << bit > 0 for bit in range(len(_BYTE_CLASSES))
    )
    before_word = is_space[:-1] & ~maybe_space[1:]
    before_word[texts.offsets[1:] - 1] = False
    split_mask = np.append(before_word, False)
    split_mask[1:] |= before_word & (texts.data[:-1] != ord(" "))
    split_mask[1:] |= is_alnum[:-1] & is_punct[1:]
    return split_mask
