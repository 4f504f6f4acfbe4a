"""Tests that encoding with cached chunks matches tokenizing the full text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermart.llm import tokens
from ledgermart.llm.tokens import CachingEncoder, read_tokenizer_definition
from tests.llm.support import plain_tokenizer, generate_text, get_tokenizer_path

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u1680",
        "\u2003",
        "\u3000",
        "\x00",
    ),
    *("a", "The", "'", "'s", "'ll", "t", "1", "42", ".", ",", "!?", "_"),
    *("é", "í", "à", "×", "ω", "Я", "中", "\U0001f600"),
    *("<|endoftext|>", "<|", "endoftext", "|>"),
]
TEXT_STRATEGY = st.none() | st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


def assert_encoding_matches_tokenizer(encoder, tokenizer_name, texts):
    token_ids, offsets = encoder.encode(
        pa.array(["cut off", *texts], pa.string())[1:], end_id=7
    )
    expected = [
        [
            *plain_tokenizer(tokenizer_name)
            .encode(text or "", add_special_tokens=False)
            .ids,
            7,
        ]
        for text in texts
    ]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_tokenizer_on_random_texts(name):
    encoder = CachingEncoder(read_tokenizer_definition(get_tokenizer_path(name)))

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
    def check_encoding(texts):
        assert_encoding_matches_tokenizer(encoder, name, texts)

    check_encoding()


def test_chunk_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_CHUNKS", 100)
    encoder = CachingEncoder(read_tokenizer_definition())
    assert_encoding_matches_tokenizer(
        encoder, "byte_bpe_50k.json", [generate_text(1, 20_000, vocabulary=10**6)]
    )
    assert len(encoder._remembered) <= 100 + tokens._CHUNKS_PER_CALL
