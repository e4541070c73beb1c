"""Token files hold what the tokenizer gives, and any token can be read alone."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelens.llm import token_codes
from carelens.llm.jobs import token_files, tokenizer_file
from tests.llm.cases import SCHEMA, odd_documents


def expected(rows, end=1):
    encoder = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    start, out = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, end], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_files_of_a_table_match_the_tokenizer(spark, data_root, table):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, token_files(spark, f"{data_root}/{table}").collect())) == sorted(expected(rows))


def test_odd_rows_and_several_files_per_task(spark, monkeypatch):
    monkeypatch.setattr(token_codes, "FILE_TOKENS", 300)
    rows = odd_documents()
    found = token_codes.encode_to_files(spark.createDataFrame(rows, SCHEMA), tokenizer_file("word_bpe_49k.json")).collect()
    key = lambda r: (r[1], r[2])
    got = sorted(map(tuple, found), key=key)
    want = sorted(expected([r[:2] for r in rows]), key=key)
    assert [r[2:] for r in got if r[0] != 35] == [r[2:] for r in want if r[0] != 35] and len(got) == len(rows)
    assert [r[0] for r in got] == [r[0] for r in want]


def test_letters_that_end_in_a_mark_once_normalised():
    words = ["CUMHURİYETİ", "पढ\u095c", "\u05d0\ufb2a", "café", "cafe\u0301", "ΟΔΟΣ", "한국", "\u1112\u1161", "naïve", "ǅ", "ŉ", "word"]
    texts = [f"{word}{signs} {word}" for word in words for signs in (",", ".", "...", "!?", "1", "(2)", "-")]
    name = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(name)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in token_codes.WordEncoder(name).encode(texts)]
    assert found == [whole.encode(text, add_special_tokens=False).ids for text in texts]


def test_no_documents(spark):
    assert token_codes.encode_to_files(spark.createDataFrame([], SCHEMA), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_single_tokens_without_decoding(scratch):
    ids = np.random.default_rng(1).choice([0, 3, 255, 256, 70_000, 2**24, 2**32 - 1, 9000], 5000).astype("<u4")
    uri = os.path.join(scratch, "tokens.bin")
    token_codes.write_token_file(uri, [4, None], [ids[:1234].tobytes(), ids[1234:].tobytes()])
    file = token_codes.TokenFile(uri)
    assert (file.all_tokens() == ids).all()
    assert all(file.token(i) == ids[i] for i in [*range(0, 5000, 37), 511, 512, 513, 4999])
    doc_ids, missing, sizes = file.directory()
    assert doc_ids[0] == 4 and missing.tolist() == [False, True] and sizes.tolist() == [1234, 3766]
    with pytest.raises(IndexError):
        file.token(5000)


def test_random_words_are_encoded_as_the_library_does():
    rng = random.Random(4)
    letters = "ab| |́é'sÀß漢1.,!?İक़-|<>  😀\n"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(4000)] + ["|", "a |", "| |", "<|endoftext|> a"]
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = token_codes.WordEncoder(tokenizer_file("word_bpe_49k.json"))
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
