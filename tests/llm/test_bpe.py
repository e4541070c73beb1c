"""Encoding and decoding agree with the tokenizer library on any text."""

import hashlib
from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carelens.llm import bpe
from carelens.llm.jobs import byte_pairs, tokenizer_file
from tests.llm.cases import SCHEMA, odd_documents

FILE = tokenizer_file("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(FILE)
PIECES = st.sampled_from(["the", " ", "  ", "\n", "\t", "'s", "'S", "\x1c", "\x85", " ", "é", "é", "٣", "😀", "<|endoftext|>", "!", "漢字", "K", "x" * 70])


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.lists(PIECES).map("".join)))
def test_same_ids_and_text_as_the_library(text):
    ids = bpe.coder(FILE).encode(text)
    assert list(ids) == LIBRARY.encode(text, add_special_tokens=False).ids
    assert bpe.coder(FILE).decode(ids) == LIBRARY.decode(list(ids), skip_special_tokens=False) == text


def test_broken_utf8_becomes_replacement_characters():
    ids = bpe.coder(FILE).encode("漢")[:1]
    assert bpe.coder(FILE).decode(array("I", ids)) == LIBRARY.decode(list(ids), skip_special_tokens=False)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_digests_of_a_table(spark, data_root, table):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").collect()}
    found = byte_pairs(spark, f"{data_root}/{table}").collect()
    assert len(found) == len(texts)
    for row in found:
        ids = LIBRARY.encode(texts[row.doc_id], add_special_tokens=False).ids
        text = LIBRARY.decode(ids, skip_special_tokens=False)
        assert row[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_token_columns_keep_other_columns(spark):
    rows = odd_documents()
    docs = spark.createDataFrame([(*r, "old") for r in rows], SCHEMA + ", token_ids string")
    found = bpe.encode_documents(docs, FILE).collect()
    assert [r[:5] for r in map(tuple, found)] == rows
    assert [r.token_ids for r in found] == [LIBRARY.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    assert bpe.encode_documents(docs.limit(0), FILE).count() == 0
