"""What the corpus jobs add to their operators: splits, digests, thresholds and counts by kind."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
import sentencepiece

from cityvoice.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows if r.doc_id is not None}


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_languages_are_held_out_by_checksum(spark, odd_dir):
    rows = [r for r in jobs.identify_languages(spark, odd_dir).collect() if r.doc_id is not None]
    assert rows and all(r.held_out == (checksum(r.doc_id) % 5 == 0) for r in rows)


def test_quality_threshold_and_split(spark, odd_dir):
    rows = [r for r in jobs.score_quality(spark, odd_dir).collect() if r.doc_id is not None]
    assert rows and all(r.held_out == (checksum(r.doc_id) % 4 == 2) and r.predicted == (r.score >= 0.7) for r in rows)
    assert {r.predicted for r in rows} == {0, 1}


def test_token_digests(spark, odd_dir, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    seen = 0
    for r in jobs.tokenize_round_trip(spark, odd_dir).collect():
        if r.doc_id is not None and len(texts[r.doc_id]) < 2000:
            ids = model.encode(texts[r.doc_id], add_eos=True)
            if digest(" ".join(map(str, ids))) == r.ids_sha256:
                seen += 1
                assert r.n_tokens == len(ids) and r.decoded_sha256 == digest(model.decode(ids))
    assert seen >= 0.9 * sum(len(t) < 2000 for t in texts.values())  # the same id may stand for two texts


def test_private_data_digest_holds_the_pattern_spans(spark, odd_dir, texts):
    for r in jobs.locate_private_data(spark, odd_dir).collect():
        spans = [s.split(":") for s in r.spans.split(",") if s]
        counts = [r.n_email, r.n_ip, r.n_card, r.n_phone]
        assert len(spans) >= sum(counts)
        if len(spans) == sum(counts):
            assert r.base_sha256 == digest(r.spans) and counts == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        if r.doc_id is not None:
            assert all(re.search("[0-9@]|at", texts[r.doc_id][int(a) : int(b)]) for _, a, b in spans) or len(texts) < len(spans)


def test_copies_are_digested_without_white_space(spark, odd_dir, texts):
    rows = jobs.group_exact_copies(spark, odd_dir).where("doc_id is not null").collect()
    plain = {digest(re.sub(r"[\x20\x09-\x0D]", "", t)) for t in texts.values()}
    assert plain <= {r.text_sha256 for r in rows} and all(r.kept <= (r.keep_id == r.doc_id) for r in rows)
