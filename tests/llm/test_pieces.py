"""Encoding with source spans, against the tokenizer's own library."""

import os
import random

import pytest
import sentencepiece

from roadcast.llm import pieces

PARTS = ["a", "b", " ", "  ", "é", "é", "中", "😀", "<s>", "\t", "\n", "the ", "ing", "ﬁ", "Ａ", "▁", "\0", "　",
         "㍿", "\xa0", "x" * 70]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(1)
    return ["", "   ", "\n"] + ["".join(r.choice(PARTS) for _ in range(r.randint(0, 60))) for _ in range(500)]


def test_ids_and_spans_equal_the_library(model, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for text, (ids, starts, ends) in zip(texts, pieces.PieceCodec(model).encode(texts)):
        proto = library.encode(text, return_type="proto")
        assert ids.tolist() == [1, *(p.id for p in proto.pieces), 2]
        assert list(zip(starts[1:-1], ends[1:-1])) == [(p.begin, p.end) for p in proto.pieces]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_compiled_maps_replace_the_longest_prefix_and_keep_its_source(model, texts, rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    codec = pieces.PieceCodec(model)
    rules = [dict(pieces._fields(v)) for k, v in pieces._fields(library.serialized_model_proto()) if k == pieces.NORMALIZER]
    codec.map, codec.prefix, codec.trim = pieces.CharacterMap(rules[0].get(pieces.CHARACTER_MAP, b"")), True, True
    for text in texts:
        found, source = codec.normalised(text.encode())
        characters = [i for i, byte in enumerate(found) if byte & 0xC0 != 0x80] + [len(found)]
        places = [len(text.encode()[:source[i]].decode()) for i in characters]
        assert (found.decode(), places) == library.normalize(text, with_offsets=True)


def test_rows_come_back_with_their_texts(spark, model, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(1, None, 5), (1, "same", 5), (1, "same", 5), (None, "no id", None), (2, "long " * 50_000, 1)]
    docs = spark.createDataFrame(rows + [(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    back = pieces.decoded(pieces.encoded(docs, model), model).collect()
    wanted = [(i, library.decode(library.encode(t or "", add_bos=True, add_eos=True))) for i, t, _ in docs.collect()]
    assert sorted(((r.doc_id, r.text) for r in back), key=str) == sorted(wanted, key=str)
    assert pieces.encoded(docs.limit(0), model).count() == 0
