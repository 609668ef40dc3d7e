"""Test that encoding with a word cache produces the same token IDs as tokenizing whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wardlake.llm import tokens, workers
from wardlake.llm.tokens import Vocabulary

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 aAJÉµ,!İΣß'.12中🚕",
    "́",
    "̌",
    "'s",
    "word",
    "<|endoftext|>",
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return path, Tokenizer.from_file(path)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts)
def test_token_ids_match_reference_tokenizer(tokenizer_file, batch):
    path, tokenizer = tokenizer_file
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "MAX_REMEMBERED_WORDS", 40)
        token_ids, offsets = Vocabulary(path).encode(pa.array(["skipped", *batch])[1:])
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in batch
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_blocks_respect_size_limit_and_preserve_rows(monkeypatch):
    monkeypatch.setattr(workers, "BLOCK_BYTES", 100)
    rows = ["x" * size for size in (10, 500, 20, 30, 40, 0)]
    blocks = list(workers.blocks([pa.array(rows), pa.array([], pa.string())]))
    assert [text for block in blocks for text in block.to_pylist()] == rows
    assert all(block.nbytes <= 100 or len(block) == 1 for block in blocks)
