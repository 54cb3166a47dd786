import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rillet.llm.frame_of_reference import pack, unpack
from rillet.llm.token_files import read_tokens, token_file_report, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
END = 1


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700), st.integers(0, 700), st.integers(0, 700))
@settings(max_examples=150, deadline=None)
def test_packing_round_trip(values, a, b):
    packed = pack(np.array(values, np.uint32))
    assert unpack(packed).tolist() == values
    assert unpack(packed, min(a, b), max(a, b)).tolist() == values[min(a, b):max(a, b)]


def test_packing_is_small():
    draw = np.random.default_rng(1)
    values = draw.integers(5_000_000, 5_000_000 + 1000, 100_000).astype(np.uint32)
    values[::50] = 2**31
    assert len(pack(values)) < 2 * len(values)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


# Texts made up for the tests: combining marks, contractions, odd spaces, punctuation runs, special tokens in any case.
TEXTS = {5: "Hello, World... it's J̌x é.", 2: None, 3: "", 11: "a.b,c ., x y　z\x1cq", 7: "1d10t!! 100,000.5 don't.'s",
         8: "İstanbul T̈ ≠ ≮", 1: "word " * 30_000, 9: "x" * 5_000, 10: "\x00 \t\r\n",
         12: "A<|ENDOFTEXT|>B <|StartOfText|> C<|endoftext|>D <|startoftext|>."}


def test_ids_equal_the_tokenizers(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()], "doc_id long, text string, shard string")
    write_token_files(docs, f"{tmp_path}/ids", FILE, END)
    got = {r.doc_id: r for r in read_tokens(spark, f"{tmp_path}/ids").collect()}
    at = 0
    for doc_id in sorted(TEXTS):
        want = [*tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, END]
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids) == (at, len(want), want), doc_id
        at += len(want)


def test_odd_documents(spark, tokenizer, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    at = 0
    for row in token_file_report(spark, odd, FILE).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, END]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", FILE)
    assert read_tokens(spark, f"{tmp_path}/none").count() == 0
