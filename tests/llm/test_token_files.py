from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import subwords
from ledgerline.llm import token_files as tf

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@given(st.lists(st.integers(0, 2 ** 32 - 1) | st.integers(0, 300), max_size=40))
def test_numbers_survive_packing(numbers):
    numbers = np.array(numbers, np.uint32)
    control, data = tf.pack(numbers)
    assert len(control) == -(-len(numbers) // 4)
    assert tf.unpack(control, data, len(numbers)).tolist() == numbers.tolist()


def test_frequent_ids_take_one_byte():
    out = io.BytesIO()
    id_of = np.array([900_000, 7], np.uint32)
    rank_of = np.zeros(900_001, np.uint32)
    rank_of[id_of] = [0, 1]
    tf.write_block(out, [5, 6], [np.array([900_000] * 8), np.array([7])], rank_of)
    assert len(out.getvalue()) == 24 + 2 * 16 + 3 + 9
    out.seek(0)
    (doc_ids, counts, ids), = tf.read_blocks(out, id_of)
    assert (doc_ids.tolist(), counts.tolist(), ids.tolist()) == ([5, 6], [8, 1], [900_000] * 8 + [7])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("ab é1_'s.,  \n\n\t\x1f\x85\x00 "), max_size=40), max_size=5))
def test_encoder_equals_the_library(texts):
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    found = subwords.load_encoder(TOKENIZER).encode(pa.array(texts, pa.string()))
    assert [one.tolist() for one in found] == [
        library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_encoder_may_forget(monkeypatch):
    monkeypatch.setattr(subwords, "KNOWN_PARTS", 2)
    encoder = subwords.SubwordEncoder(TOKENIZER)
    text = pa.array(["one two three\nfour", "one five"])
    assert [a.tolist() for a in encoder.encode(text)] == [a.tolist() for a in encoder.encode(text)]


def test_documents_come_back_in_order(spark, monkeypatch):
    rows = [(i, f"text number {i} " * (i % 5), i) for i in range(300, 0, -1)]
    rows += [(None, "no id", 1), (7, "second seven", 1), (400, None, None), (401, "", 1), (402, "ü" * 90_000, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(5)
    found = tf.token_file_report(documents, TOKENIZER).collect()
    library = Tokenizer.from_file(TOKENIZER)
    expected, start = [], 0
    encoded = [(i, library.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows]
    for doc_id, ids in sorted(encoded, key=lambda r: (r[0] is not None, r[0] or 0, np.array(r[1], "<i4").tobytes())):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected
    assert tf.token_file_report(documents.limit(0), TOKENIZER).count() == 0


def test_ids_can_be_read_back(spark, tmp_path):
    documents = spark.createDataFrame([(2, "one two"), (1, "three")], "doc_id long, text string")
    files = tf.write_token_files(documents, str(tmp_path / "tokens"), TOKENIZER)
    rows = tf.read_token_files(files, str(tmp_path / "tokens")).orderBy("start").collect()
    library = Tokenizer.from_file(TOKENIZER)
    assert [(r.id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == [
        (1, library.encode("three").ids + [2]), (2, library.encode("one two").ids + [2])]
