"""Test helpers for loading encoders and computing reference token ids with the tokenizers library."""

from collections.abc import Iterable
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from cashtide.llm.queries import EOS_TOKEN_ID
from cashtide.llm.tokenizing import Encoder, tokenizer_path


@cache
def encoder(name: str) -> Encoder:
    return Encoder.from_file(tokenizer_path(name), EOS_TOKEN_ID)


def reference_token_ids(
    token_encoder: Encoder, texts: Iterable[str | None]
) -> list[bytes]:
    """Return the token ids of each whole text followed by the EOS id, as little-endian 32-bit integers."""
    encodings = (
        _load_reference_tokenizer(token_encoder.definition).encode(
            text or "", add_special_tokens=False
        )
        for text in texts
    )
    return [
        np.array([*encoding.ids, token_encoder.end_id], "<u4").tobytes()
        for encoding in encodings
    ]


@cache
def _load_reference_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer
