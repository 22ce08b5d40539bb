"""Learned operators: held-out accuracy, brute-force counts, and defined results for odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from conftest import sentence
from layouts import PAGES

from cityvoice.llm import language, main_text, perplexity, quality, revisits


def test_language_of_held_out_texts(spark, corpus, corpus_rows, no_corpus):
    model = language.train(corpus)
    got = {r[0]: r for r in language.identify(corpus, model).collect()}
    for doc_id, text, *_ in corpus_rows:
        written = any(c.isalpha() for c in text or "")
        assert (got[doc_id].lang_pred == "und") == (not written) and 0 <= got[doc_id].score <= 1
    draw = random.Random(99)
    fresh = [(i, sentence(draw, lang, 40), lang) for i, lang in enumerate(["en", "de", "th"] * 20)]
    table = spark.createDataFrame(fresh, "doc_id long, text string, lang string")
    predicted = {r.doc_id: r.lang_pred for r in language.identify(table, model).collect()}
    assert sum(predicted[i] == lang for i, _, lang in fresh) >= 57
    assert {r.lang_pred for r in language.identify(table, language.train(no_corpus)).collect()} == {"und"}
    assert language.identify(no_corpus, model).count() == 0


def test_quality_of_held_out_texts(spark, corpus, no_corpus):
    draw = random.Random(3)
    rows = []
    for i in range(600):
        words = sentence(draw, "en", draw.randint(20, 90)).split()
        good = i % 4 > 0
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table, table.where("doc_id < 400").select("doc_id", "quality"))
    scores = {r[0]: r[1] for r in quality.score_documents(table, model).collect()}
    assert sum((scores[i] >= 0.7) == bool(good) for i, _, good in rows[400:]) >= 195
    kept = quality.good_documents(table, model)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.7}
    odd = quality.score_documents(corpus, quality.train(no_corpus, table.limit(0)))
    assert odd.count() == corpus.count() and odd.where("score between 0 and 1").count() == corpus.count()


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    signs = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(again)


def test_rule_counts_equal_brute_force(spark, corpus, corpus_rows, no_corpus):
    extra = [(1, "a b c a b c\nx | *\nx | *\n x\n\n \n", "en"), (2, "go " * 80, "en"), (3, "é # ü\v& 字", None)]
    table = corpus.select("doc_id", "text", "lang").union(spark.createDataFrame(extra, "doc_id long, text string, lang string"))
    texts = {r[0]: r[1] for r in [*corpus_rows, *extra]}
    for r in perplexity.judge_documents(table).collect():
        assert tuple(r[1:6]) == _counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert perplexity.judge_documents(no_corpus).count() == 0


def _kneser_ney(texts):
    """A plain modified Kneser-Ney model of word pairs: the chance of a word by itself, and after another one (None: the text's start)."""
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    before, total, taken = Counter(b for _, b in pairs), Counter(), Counter()

    def discount(counts):
        n = [sum(c == k for c in counts.values()) for k in range(1, 5)]
        if not all(n):
            return [0, 0.5, 1, 1.5]
        y = n[0] / (n[0] + 2 * n[1])
        found = [0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
        return found if all(0 <= d <= k for k, d in enumerate(found)) else [0, 0.5, 1, 1.5]

    off, word_off = discount(pairs), discount(before)
    for (a, _), n in pairs.items():
        total[a] += n
        taken[a] += off[min(n, 3)]
    unknown = sum(word_off[min(n, 3)] for n in before.values()) / (len(before) + 1)

    def alone(b):
        return (before[b] - word_off[min(before[b], 3)] + unknown) / len(pairs)

    def after(a, b):
        return (pairs[a, b] - off[min(pairs[a, b], 3)] + taken[a] * alone(b)) / total[a] if total[a] else alone(b)

    assert np.isclose(sum(map(alone, before)) + alone("\0unknown"), 1)
    assert np.isclose(sum(after(None, b) for b in before) + after(None, "\0unknown"), 1)
    return alone, after


def test_perplexities_equal_brute_force(spark, corpus, corpus_rows, monkeypatch):
    monkeypatch.setattr(perplexity, "BYTES_PER_OWNER", 100_000)  # several owners
    texts = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in corpus_rows}
    half = {r[0]: zlib.crc32((r[1] or "").encode()) & 1 for r in corpus_rows}
    models = [_kneser_ney([t for i, t in texts.items() if half[i] != which]) for which in range(2)]
    for r in perplexity.measure_texts(corpus).collect():
        t = texts[r.doc_id]
        if not t:
            assert r.log_perplexity is None and r.log_pair_perplexity is None
            continue
        alone, after = models[half[r.doc_id]]
        one, two = sum(np.log(alone(w)) for w in t), sum(np.log(after(*p)) for p in zip([None, *t], t))
        # shortened fingerprints may rarely be shared
        assert np.isclose(r.log_perplexity, -one / len(t), atol=0.001) and np.isclose(r.log_pair_perplexity, -two / len(t), atol=0.001)


def test_words_out_of_order_are_rejected(spark):
    """Made-up sentences whose words all start and end alike, so that only the order of words tells them from shuffled ones."""
    draw = random.Random(8)
    things, deeds, places = ([f"a{kind}{i}o" for i in range(40)] for kind in ("thing", "deed", "place"))

    def text():
        return [w for _ in range(draw.randint(30, 80)) for w in map(draw.choice, (things, deeds, places))]

    rows = [(i, " ".join(text()), "en") for i in range(400)]
    rows += [(i + 1000, " ".join(draw.sample(t, len(t))), "en") for i, t in enumerate(text() for _ in range(20))]
    kept = {r.doc_id for r in perplexity.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert sum(i < 1000 for i in kept) >= 380 and not any(i >= 1000 for i in kept)


def test_planted_bad_texts_are_rejected(spark, sf_mid):
    """Good texts of the table, some of them filled with signs or cut up by bars for the test."""
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").where("quality = 1")
    good = [r for r in documents.join(labels, "doc_id", "left_semi").orderBy("doc_id").collect() if len(r.text.split()) >= 100]
    signs = [(-1 - i, re.sub(r"(?<=\S)(?=\s)", "$$$", r.text), r.lang) for i, r in enumerate(good[:10])]
    bars = [(-101 - i, re.sub(r" ", " | ", r.text), r.lang) for i, r in enumerate(good[10:20])]
    table = documents.union(spark.createDataFrame([*signs, *bars], documents.schema))
    got = {r.doc_id: r for r in perplexity.judge_documents(table).collect()}
    assert sum(got[r.doc_id].kept for r in good if not got[r.doc_id].base_failed) >= 0.95 * sum(not got[r.doc_id].base_failed for r in good)
    assert sum(got[i].kept for i, *_ in [*signs, *bars]) <= 1


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def labeller():
    return main_text.train()


def test_main_text_in_other_layouts(labeller):
    """Most blocks are right on pages whose layouts and texts were not learned from."""
    right = []
    for page in PAGES:
        blocks = main_text.page_blocks(page)
        marks = labeller.label([main_text.block_vectors([(path, text.lstrip("§"), links) for path, text, links in blocks])])[0]
        right.append([text.startswith("§") == mark for (_, text, _), mark in zip(blocks, marks)])
    assert all(right[0]) and all(right[1])  # no article element; comments that only their name tells
    assert np.mean(np.concatenate(right)) >= 0.85


def test_main_text_of_odd_tables(spark, labeller):
    """Empty tables, repeated rows, extra columns and a very long article."""
    body = "".join(f"<p>the {i} stone lay by the road in the rain" for i in range(20_000))
    rows = [(1, "u", f"<article>{body}</article>", "x")] + [(2, "u", "<article><p>He came home after a long year</article>", "y")] * 2
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = main_text.extract_main_text(table, labeller).collect()
    assert sorted((r.page_id, r.text.count("\n") + 1) for r in got) == [(1, 20_000), (2, 1), (2, 1)]
    assert main_text.extract_main_text(table.limit(0), labeller).count() == 0


def test_main_text_of_pages(spark, labeller):
    pages, labels = main_text.training_pages(60, seed=7)
    marks = labeller.label(pages)
    assert np.mean(np.concatenate(marks) == np.concatenate(labels)) > 0.97
    page = "<html><title>T</title><body><nav><ul><li><a>Home</a><li><a>News</a></ul></nav><article><h1>A &amp; B</h1><p>One  two\n<b>three</b> four five six seven eight<br>nine<p>Next part of the story &lt;here&gt; it is</article><!-- <p>no</p> --><script>'<p>no</p>'</script><footer>&copy; us and them</footer>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<p <>>"), (5, "u", "<div>" * 3000)]
    got = {r[0]: r[2] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), labeller).collect()}
    assert got[1] == "A & B\nOne two three four five six seven eight nine\nNext part of the story <here> it is"
    assert got[2] == got[3] == got[5] == "" and len(got) == 5


@pytest.mark.parametrize("tag", ["<svg class='x' />", "<svg/>", "<svg-icon name='x'></svg-icon>", "<select-menu>", "<template-x>", "<svg>", "<select>", "<svg title='a > b'/>", "<svg><path d='x'/></svg>", "<script>'<p>'</script >"])
def test_text_after_empty_and_custom_elements_stays(tag):
    page = f"<p>One</p>{tag}<p>Two</p><svg><svg/><text>no</text><svg></svg>no</svg><p>Three"
    assert [text for _, text, _ in main_text.page_blocks(page)] == ["One", "Two", "Three"]


def test_all_class_names_count():
    (path, *_), = main_text.page_blocks("<div id='a1' class='mt-4 mb-2 p-3 bg-white text-sm comments'>Fine</div>")
    assert path == ("div", *(f".{x}" for x in "a1 mt 4 mb 2 p 3 bg white text sm comments".split()))


def test_revisits_take_the_latest_earlier_response(spark):
    tag, other = {"etag": '"a"', "content-type": "text/html", "x": "1"}, {"etag": '"b"'}
    rows = [
        (1, "http://www.site.example/p#top", "2024-01-01 10:00:00", 200, tag, "first"),
        (2, "https://SITE.example:443/p", "2024-01-01 10:30:00", 200, tag, "second"),
        (3, "http://site.example/p", "2024-01-01 10:30:00", 304, {"etag": 'W/"a"', "x": "2", "content-type": "no"}, None),
        (4, "http://site.example/p", "2024-03-01 00:00:00", 304, tag, None),
        (5, "http://site.example/p", "2024-03-01 00:00:00", 304, other, None),
        (6, "http://site.example/p", "2024-03-02 00:00:00", 304, {}, None),
        (7, "http://site.example/p", "2023-01-01 00:00:00", 304, tag, None),
        (8, None, "2024-03-02 00:00:00", 304, None, None),
        (9, "http://site.example/p", "2024-03-02 00:00:00", 404, None, "gone"),
        (10, "http://site.example/p", None, None, None, None),
    ]
    table = spark.createDataFrame(rows, "capture_id long, url string, at string, status int, headers map<string,string>, payload string")
    table = table.withColumn("captured_at", table["at"].cast("timestamp"))
    got = {r.capture_id: r for r in revisits.resolve_revisits(table).collect()}
    assert {i: r.resolution for i, r in got.items()} == {1: "full", 2: "full", 3: "resolved", 4: "resolved", 5: "changed", 6: "unproven", 7: "missing", 8: "missing", 9: "other", 10: "other"}
    assert got[3].source_id == 1 and got[3].payload == "first" and got[4].payload == "second"
    assert got[3].headers == {"etag": 'W/"a"', "x": "2", "content-type": "text/html"}
    assert revisits.resolve_revisits(table.limit(0)).count() == 0


def test_captures_without_an_id_and_repeated_ones(spark):
    """Made-up captures: each one without an id stays, and a repeated one keeps headers and payload of one row."""
    page, tag = "http://site.example/p", {"etag": '"a"'}
    rows = [(None, page, "2024-01-01", 200, tag, "old"), (None, page, "2024-01-02", 200, tag, "new"), (None, page, "2024-01-03", 304, tag, None), (None, None, None, None, None, None)]
    rows += [(1, page, "2023-01-01", 200, {"etag": f'"{i}"'}, f"text {i}") for i in range(9)] + [(2, page, "2024-01-04", 304, tag, None)] * 2
    table = spark.createDataFrame([(*r, "x") for r in rows], "capture_id long, url string, at string, status int, headers map<string,string>, payload string, row string")
    got = revisits.resolve_revisits(table.withColumn("captured_at", table["at"].cast("timestamp"))).collect()
    assert sorted((str(r.capture_id), str(r.payload), r.resolution) for r in got if r.capture_id != 1) == [
        ("2", "new", "resolved"), ("None", "None", "other"), ("None", "new", "full"), ("None", "new", "resolved"), ("None", "old", "full"),
    ]
    (one,) = [r for r in got if r.capture_id == 1]
    assert one.payload == "text " + one.headers["etag"].strip('"')


def test_messages_come_back_as_they_were():
    """Random n-grams of a few texts or many, packed for their owner and unpacked again."""
    draw = np.random.default_rng(3)
    for size, texts, values in ((0, 1, 1), (1, 1, 1), (500, 1, 50), (4000, 3000, 900), (4000, 65536, 10**9), (3000, 7, 3)):
        keys, holders = draw.integers(0, values, size).astype(np.uint64), draw.integers(0, texts, size)
        order = np.lexsort((holders, keys))
        keys, holders = keys[order], holders[order].astype(np.uint16)
        message = perplexity._pack(keys, holders, max(1, int(holders.max(initial=0)).bit_length()))
        distinct, counts, found, times = perplexity._unpack(message)
        got = Counter(dict(zip(zip(np.repeat(distinct, counts).tolist(), found.tolist()), times.tolist())))
        assert got == Counter(zip(keys.tolist(), holders.tolist()))
    sums = draw.normal(size=(2, 33)).astype(np.float32)
    assert (perplexity._unpack_sums(perplexity._pack_sums(sums)) == sums).all()
