from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm import bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
ROWS = [(1, "Hello  world's  end\n\n 12,5 <|endoftext|>", 1), (2, None, 2), (3, "", 3), (3, "", 3),
        (4, "straße 東京 ‍\x1f x " * 9000, None), (None, " ", 5), (6, "a" * 150_000, 5)]


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab éß1_'s.,  \n\t \x1f"), max_size=60), st.integers(1, 9))
def test_chunks_encode_like_the_whole(text, size):
    encoding = bpe.load_encoding(RANKS)
    parts = list(bpe.chunks(text, size))
    assert "".join(parts) == text
    assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_round_trip_of_odd_texts(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, n_tokens long")
    found = bpe.round_trip(documents, RANKS).collect()
    encoding = bpe.load_encoding(RANKS)
    expected = []
    for doc_id, text, _ in ROWS:
        ids = encoding.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert bpe.round_trip(documents.limit(0), RANKS).count() == 0


def test_columns_of_ids_decode_to_the_text(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, n_tokens long")
    ids = documents.select("text", bpe.token_ids(F.col("text"), RANKS).alias("ids"))
    back = ids.select("text", bpe.decoded(F.col("ids"), RANKS).cast("string").alias("back"))
    assert back.where("back = coalesce(text, '')").count() == len(ROWS)


@pytest.mark.parametrize("text", ["x" * 20 + " " + "y" * 5, "no letters 1 2 3"])
def test_texts_are_cut_after_letters_only(text):
    assert all(part[-1].isalpha() for part in list(bpe.chunks(text, 3))[:-1])


@pytest.mark.parametrize("text", ["{}", "a{}", "{}b", "a.{} b1", "{}\x1f{}!", "\n{}\u3000c{}"])
def test_long_white_space_is_encoded_like_short(text, monkeypatch):
    encoding = bpe.load_encoding(RANKS)
    text = text.replace("{}", " \n\n  \t" * 20_000)
    assert bpe.encode(text, encoding) == encoding.encode_ordinary(text)


def test_millions_of_blanks():
    encoding = bpe.load_encoding(RANKS)
    blanks = " " * 5_000_000  # more than the library's pattern search can take
    for text, ends in ((blanks, 0), (f"word{blanks}word", 1)):
        ids = bpe.encode(text, encoding)
        assert bpe.decode(ids, encoding) == text.encode()
        assert ids[-1:] == (encoding.encode_ordinary(" word") if ends else encoding.encode_ordinary(" "))
    assert bpe.decode(bpe.encode("7" * 3_000_000, encoding), encoding) == b"7" * 3_000_000
