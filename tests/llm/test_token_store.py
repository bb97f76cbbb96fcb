"""Tests for the token store, using direct tokenizer output as the reference."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import make_dataframe, generate_text
from tests.support import read_json
from valuewatch.errors import InvalidInputError, MissingInputError
from valuewatch.llm.output import tokenizing
from valuewatch.llm.output.token_store import TokenFormat, TokenStore

FRAGMENTS = [
    *"aZ.,'s 9\n\t\r\x00\x1c\x85\u00a0\u0301\u3000éΣİß日😀",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


def load(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def assert_same_ids(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 5000)
    tokenizer = load(name)
    encoder = tokenizing.Encoder(tokenizer.to_str().encode())
    assert encoder.uses_cache

    @settings(database=None, deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def check_encoding(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check_encoding()


def test_encodes_whole_texts_when_tokenizer_does_not_support_word_splitting():
    tokenizer = load("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = tokenizing.Encoder(tokenizer.to_str().encode())
    assert not encoder.uses_cache
    assert_same_ids(encoder, tokenizer, ["One, two.\nThree", ""])


@pytest.mark.parametrize(
    "format", [TokenFormat(), TokenFormat(end_id=70_000, chunk_ids=101, layout="bit")]
)
def test_round_trip_returns_all_rows_in_order(spark, out, format):
    rows = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(-5, 120)]
    rows += [
        (200, None),
        (201, generate_text(0, 30_000)),
        (7, "again"),
        (7, "again"),
        (None, "no id"),
    ]
    tokenizer = load("word_bpe_49k.json")
    tokenizer_path = tokenizing.get_default_tokenizer_path("word_bpe_49k.json")
    TokenStore.write(make_dataframe(spark, rows), str(out), tokenizer_path, format)
    stream, expected = [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            format.end_id,
        ]
        expected.append(
            (doc_id, len(stream), len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        stream += token_ids

    store = TokenStore.open(spark, str(out))
    assert [
        tuple(row) for row in store.documents().orderBy("start").collect()
    ] == expected
    for start, stop in (
        (950, 1400),
        (len(stream) - 3, len(stream) + 9),
        (len(stream), len(stream) + 1),
    ):
        assert (
            sum((row.ids for row in sorted(store.read(start, stop).collect())), [])
            == stream[start:stop]
        )
    manifest = read_json(out / "manifest.json")
    chunks = store.index().collect()
    assert (manifest["n_documents"], manifest["n_ids"]) == (len(rows), len(stream))
    assert sum(chunk.n_ids != format.chunk_ids for chunk in chunks) <= len(
        {chunk.shard for chunk in chunks}
    )


def test_overwriting_or_opening_incomplete_store_raises(spark, data):
    with pytest.raises(InvalidInputError):
        TokenStore.write(
            make_dataframe(spark, {1: "a"}),
            str(data),
            tokenizing.get_default_tokenizer_path("word_bpe_49k.json"),
        )
    with pytest.raises(MissingInputError):
        TokenStore.open(spark, str(data))
