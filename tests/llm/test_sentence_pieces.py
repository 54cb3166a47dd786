import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from rillet.llm.sentence_pieces import PieceTransducer, decode_pieces, encode_pieces, piece_report

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Texts made up for the tests.
TEXTS = ["", None, "Hello world, the  thing.\nNew\tline", "   spaces   ", "aaaaaaaaaaaaaaab", "ciónado ñ 漢字 🙂 ▁x", "<s> <0x0A> </s>",
         "x" * 3000, "word " * 20_000, "\x00", "é"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=FILE)


@pytest.fixture(scope="module")
def transducer():
    with open(FILE, "rb") as file:
        return PieceTransducer(file.read())


def encoded(transducer, texts):
    ids, bounds = transducer.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)], transducer.decode(ids, bounds).to_pylist()


def test_made_up_texts_equal_the_library(library, transducer):
    ids, back = encoded(transducer, TEXTS)
    assert ids == [library.encode(t or "") for t in TEXTS]
    assert back == [(t or "").replace("▁", " ") for t in TEXTS]


@given(st.lists(st.text(st.sampled_from("abcdehilnorstu .,\n'0é漢"), max_size=40), max_size=5))
@settings(max_examples=300, deadline=None)
def test_random_texts_equal_the_library(library, transducer, texts):
    ids, back = encoded(transducer, texts)
    assert ids == [library.encode(t) for t in texts]
    assert back == texts


def test_unigram_model_takes_the_cheapest_path():
    model = model_format.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece, score, kind in [("<unk>", 0, 2), *[(f"<0x{i:02X}>", 0, 6) for i in range(256)], ("▁", -3, 1), ("a", -2, 1),
                               ("b", -2.5, 1), ("ab", -3.9, 1), ("▁ab", -7.5, 1), ("ba", -3, 1), ("bab", -6, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ["abab", "  ab  ba", "babab é", "aab", "", "b"]
    assert encoded(PieceTransducer(model.SerializeToString()), texts)[0] == [library.encode(t) for t in texts]


def test_columns_round_trip(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    out = encode_pieces(docs, FILE)
    got = {r.doc_id: r for r in decode_pieces(out, FILE, text="back").collect()}
    assert all(got[i]["ids"] == library.encode(t or "") for i, t in enumerate(TEXTS))
    assert all(got[i].back == (t or "").replace("▁", " ") for i, t in enumerate(TEXTS))
    assert encode_pieces(docs.limit(0), FILE).count() == 0


def test_odd_documents(spark, library, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = piece_report(spark, odd, FILE).collect()
    assert len(rows) == len(texts) and all(r.round_trip for r in rows)
    assert all(np.array_equal(r["ids"], library.encode(texts[r.doc_id])) for r in rows)
