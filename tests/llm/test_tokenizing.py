"""Word-by-word encoding matches the tokenizers library's encoding of whole texts."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cashtide.llm.memo import ChunkCache
from cashtide.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, STORAGE_TOKENIZER
from cashtide.llm.text import Texts
from cashtide.llm.tokenizing import Encoder
from tests.llm.tokens import encoder, reference_token_ids

_SPACES = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000\ufeff"
_TEXT_FRAGMENTS = [
    *_SPACES,
    *"'.,<=7sAΣİé\u0301\u0338😀\0",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@settings(deadline=None, database=None, max_examples=400)
@example(["\n\n", "word"])
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunking_preserves_token_ids(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.binary()))
    assert [
        token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(encoder(name), texts)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_encodes_latin_greek_and_cyrillic_characters_at_every_word_position(name):
    texts = [f"{c} {c}{c}\n{c}he T{c}e th{c} {c}'s" for c in map(chr, range(0x530))]
    ids, offsets = encoder(name).encode(pa.array(texts, pa.binary()))
    assert [
        token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(encoder(name), texts)


def test_unrecognized_tokenizer_definition_falls_back_to_whole_text_encoding():
    definition = json.loads(encoder(PACKING_TOKENIZER).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    prefix_encoder = Encoder(json.dumps(definition), EOS_TOKEN_ID)
    text = "one,\ntwo"
    assert [
        prefix_encoder.encode(pa.array([text], pa.binary()))[0].tobytes()
    ] == reference_token_ids(prefix_encoder, [text])


def test_full_cache_evicts_entries_and_returns_correct_values():
    cache_misses = []
    cache = ChunkCache(
        lambda chunks: cache_misses.extend(chunks) or list(map(int, chunks)),
        pa.int32(),
        size=500,
    )
    for numbers in (range(100), range(150), range(150)):
        texts = Texts.of(pa.array(map(str, numbers), pa.binary()), after=b"")
        assert cache.apply(texts, np.zeros(len(texts.data), bool))[
            0
        ].to_pylist() == list(numbers)
    assert (cache_misses.count("0"), cache_misses.count("99")) == (1, 3)


@settings(deadline=None, database=None)
@given(
    st.integers(1, 5),
    st.sampled_from([0, 60, 9_000]),
    st.lists(st.lists(st.text("ab\0é", min_size=1)), max_size=6),
)
def test_cache_returns_correct_values_on_slot_collisions(slots, size, batches):
    cache = ChunkCache(
        lambda chunks: [chunk[::-1] for chunk in chunks], pa.string(), size, slots
    )
    for chunks in batches * 2:
        texts = Texts.of(pa.array(chunks, pa.binary()), after=b"")
        assert cache.apply(texts, np.zeros(len(texts.data), bool))[0].to_pylist() == [
            chunk[::-1] for chunk in chunks
        ]
