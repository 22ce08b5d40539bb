from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from cityvoice.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def test_table_matches_library(corpus, corpus_rows, no_corpus, model_file, library):
    got = {r[0]: (r[1], r[2]) for r in pieces.encode_and_decode(corpus, model_file).collect()}
    for doc_id, text, *_ in corpus_rows:
        ids = library.encode(text or "", add_eos=True)
        assert got[doc_id] == (ids, library.decode(ids))
    assert pieces.encode_and_decode(no_corpus, model_file).count() == 0


def test_workers_forget_old_words_after_a_partition(corpus, model_file):
    def remember_old(batches):
        for model in pieces._MODELS.values():
            model.packed.older = {"old": b""}
        yield from batches

    def count_old(batches):
        old = [len(m.packed.older) for m in pieces._MODELS.values()]
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(old)]), pa.array([sum(old)])], names=["models", "words"])

    one = corpus.coalesce(1)
    pieces.encode_and_decode(one, model_file).agg({"ids": "max"}).first()
    one.select("doc_id").mapInArrow(remember_old, "doc_id long").agg({"doc_id": "max"}).first()
    pieces.encode_and_decode(one, model_file).agg({"ids": "max"}).first()
    found = one.mapInArrow(count_old, "models long, words long").collect()
    assert sum(r.models for r in found) > 0 and sum(r.words for r in found) == 0


def test_any_characters_match_library(model_file, library):
    with open(model_file, "rb") as file:
        model = pieces.PieceModel(file.read())
    draw = random.Random(0)
    for _ in range(5000):
        text = "".join(draw.choices("abcdethin   \n\t▁é😀Ж中0123.<>/s\x00", k=draw.randint(1, 50)))
        ids = library.encode(text, add_eos=True)
        assert np.frombuffer(model.encode(text), "<i4").tolist() == ids
        assert model.decode(ids) == library.decode(ids)
        ids = draw.choices(range(600), k=9)
        assert model.decode(ids) == library.decode(ids)
    for n in range(70):
        assert np.frombuffer(model.encode(" " * n + "the"), "<i4").tolist() == library.encode(" " * n + "the", add_eos=True)


def test_words_of_cut_pieces_match_library(model_file, library):
    """Made-up words joined from parts of pieces, for which the longest piece is often wrong, and one word without end."""
    with open(model_file, "rb") as file:
        model = pieces.PieceModel(file.read())
    draw = random.Random(5)
    known = [p for p in model.ids if len(p) > 1]
    words = ["".join(draw.choice(known)[: draw.randint(1, 9)] for _ in range(draw.randint(1, 7))) + draw.choice(["", "😀", "中x"]) for _ in range(5000)]
    for text in [*words, "中" * 50_000, "".join(words).replace(pieces.SPACE, "")]:
        assert np.frombuffer(model.encode(text), "<i4").tolist() == library.encode(text, add_eos=True)
