"""Quality rules: simple counts, then perplexity bands for each language.

The language model is a modified Kneser-Ney model of words and pairs of
neighbouring words. It grows with the texts. They are dealt into two halves by
their content, and each half is predicted from the counts of the other one, so
that neither a text nor its copies vouch for it.

No machine holds the model. Senders (runs of texts) send sorted word pairs, with
the texts that hold them, to the owners of ranges of pairs. An owner adds up the
counts in its range. How many different words come before a word is added up in
a second exchange. Then each owner knows the chances of its pairs, and returns
each text's share of the log probability.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityvoice.llm.batches import text_buffers, text_slices
from cityvoice.llm.copies import rice_decode, rice_encode
from cityvoice.llm.shingles import sequence_prints, word_prints
from cityvoice.operators.bounded import sized_broadcast
from cityvoice.session import shared_root
from cityvoice.workers import ship_package

# Words that a sender gathers before it sends, about, and bytes of text whose word pairs one owner counts.
WORDS_PER_SENDER = 1_000_000
BYTES_PER_OWNER = 20 << 20
# Bytes of text that a sender reads at once; its tables take some 50 times as much.
SLICE_BYTES = 1 << 20
# Texts of a sender are numbered in 16 bits.
TEXTS_PER_SENDER = 1 << 16
# Frequent words have codes below this, which pack well; the code of any other word is 32 bits of its fingerprint.
FREQUENT = 1 << 16
# Bytes of text, about, that show which words are frequent and where to part the ranges. Neither changes a count.
TRIAL_BYTES = 3 << 20

WHITE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
SIGNS = np.isin(np.arange(256), [*b"#*$%&|<>"])


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and the words' texts."""
    white = WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~white & (edge[:-1] | np.concatenate(([True], white))[:-1]))
    ends = np.flatnonzero(~white & (edge[1:] | np.concatenate((white, [True]))[1:])) + 1
    return word_prints(data, starts, ends), np.searchsorted(offsets, starts, side="right") - 1


def _pairs(words: np.ndarray, texts: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each word's code, below that of the word before it (0 before a text's first). ``frequent``: sorted fingerprints, the first one 0."""
    codes = words >> np.uint64(32)
    codes[codes < FREQUENT] += np.uint64(FREQUENT)
    place = np.searchsorted(frequent, words, side="right") - 1
    codes = np.where(frequent[place] == words, place.astype(np.uint64), codes)
    before = np.concatenate((np.zeros(1, np.uint64), codes))[: len(codes)]
    before[np.flatnonzero(np.diff(texts, prepend=-1))] = 0
    return (before << np.uint64(32)) | codes


def _by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeats(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and words in 3-word windows found twice or more."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    words = text.split()
    if len(words) < 4:
        return len(lines) - len(set(lines)), 0
    _, place, counts = np.unique(sequence_prints(words, 3), return_inverse=True, return_counts=True)
    again = counts[place] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return len(lines) - len(set(lines)), int(covered.sum())


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    white = WHITE[data]
    starts = ~white
    after = np.concatenate(([True], white))[:-1]
    after[offsets[:-1][offsets[:-1] < len(data)]] = True
    raw = data.tobytes()
    repeats = np.array([_repeats(raw[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64).reshape(-1, 2)
    characters = starts & ((data & 0xC0) != 0x80)
    return [_by_text(starts & after, offsets), _by_text(characters, offsets), _by_text(SIGNS[data], offsets), *repeats.T]


def _runs(first: np.ndarray, size: int) -> bytes:
    """One bit for each of ``size`` entries, set where a run of equal ones begins."""
    bits = np.zeros(size, np.uint8)
    bits[first] = 1
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def _run_lengths(bits: bytes, size: int) -> np.ndarray:
    return np.diff(np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=size)), append=size).astype(np.int32)


def _digits(base: int) -> tuple[np.ndarray, int]:
    """Place values of as many digits of ``base`` as fit into 63 bits, and the bits that they take together."""
    count = max(1, int(63 / np.log2(max(base, 2))))
    return np.array([base**i for i in range(count)], np.uint64), (base**count - 1).bit_length()


def _pack_numbers(numbers: np.ndarray, base: int) -> bytes:
    """Numbers below ``base``, several at a time as the digits of a larger one."""
    places, width = _digits(base)
    rows = np.zeros(-(-len(numbers) // len(places)) * len(places), np.uint64)
    rows[: len(numbers)] = numbers
    joined = (rows.reshape(-1, len(places)) * places).sum(1, dtype=np.uint64)
    return np.packbits(np.unpackbits(joined.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - width :]).tobytes()


def _unpack_numbers(body: bytes, count: int, base: int) -> np.ndarray:
    places, width = _digits(base)
    rows = -(-count // len(places))
    bits = np.zeros((rows, 64), np.uint8)
    bits[:, 64 - width :] = np.unpackbits(np.frombuffer(body, np.uint8), count=rows * width).reshape(rows, width)
    joined = np.packbits(bits, axis=1).view(">u8").astype(np.uint64)
    return (joined // places % np.uint64(max(base, 1))).ravel()[:count]


def _pack_sums(sums: np.ndarray) -> bytes:
    """32-bit numbers with their first bytes side by side, which are much alike, then the second ones, and so on."""
    return zlib.compress(sums.astype(">f4").reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def _unpack_sums(body: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(body), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(">f4").reshape(2, -1)


def _pack_pairs(keys: np.ndarray) -> list[tuple[int, bytes]]:
    """Sorted different pairs of codes, by whether each of the two words is frequent."""
    first, second = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
    packed = []
    for bits, fits in ((16, second < FREQUENT), (32, second >= FREQUENT)):
        for there in (fits & (first < FREQUENT), fits & (first >= FREQUENT)):
            packed.append((int(there.sum()), rice_encode((first[there] << np.uint64(bits)) | second[there])))
    return packed


def _unpack_pairs(packed: list[tuple[int, bytes]]) -> np.ndarray:
    values = [rice_decode(body, count) for count, body in packed]
    short = np.concatenate(values[:2])
    return np.sort(np.concatenate(((short >> np.uint64(16) << np.uint64(32)) | (short & np.uint64(0xFFFF)), *values[2:])))


def _pack(keys: np.ndarray, texts: np.ndarray, width: int) -> tuple:
    """Sorted keys and their texts, packed: each distinct key, the texts (numbers of ``width`` bits) that hold it, and how often.

    Keys are packed by kinds: those that one text holds, that two or three hold,
    that four to seven hold, and so on. The more texts, the smaller are the gaps
    between their numbers, which are packed in place of the numbers.
    """
    new_key = np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    new_text = new_key.copy()
    new_text[1:] |= texts[1:] != texts[:-1]
    held = np.flatnonzero(new_text)
    counts = np.diff(np.flatnonzero(new_key[held]), append=len(held))
    kinds = np.frexp(counts)[1].astype(np.uint8)
    kind_of, holders = np.repeat(kinds, counts), texts[held]
    base = int(texts.max(initial=0)) + 1
    packed = {1: (int((kind_of == 1).sum()), _pack_numbers(holders[kind_of == 1], base))}
    for kind in set(kinds.tolist()) - {1}:
        there = kinds == kind
        ranks = np.repeat(np.arange(there.sum(), dtype=np.uint64), counts[there])
        packed[kind] = len(ranks), rice_encode((ranks << np.uint64(width)) + holders[kind_of == kind].astype(np.uint64))
    sizes = len(counts), len(keys), width, base
    return sizes, _pack_pairs(keys[new_key]), zlib.compress(kinds.tobytes(), 1), packed, _runs(held, len(keys))


def _unpack(message: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, in how many texts each is, these texts, and how often it is in each."""
    (distinct, size, width, base), keys, kinds, packed, times = message
    kinds, counts, texts = np.frombuffer(zlib.decompress(kinds), np.uint8), np.ones(distinct, np.int32), {}
    for kind, (held, body) in packed.items():
        if kind == 1:
            texts[kind] = _unpack_numbers(body, held, base)
        else:
            values = rice_decode(body, held)
            counts[kinds == kind] = np.bincount((values >> np.uint64(width)).astype(np.int64))
            texts[kind] = values & np.uint64((1 << width) - 1)
    kind_of = np.repeat(kinds, counts)
    holders = np.zeros(len(kind_of), np.uint16)
    for kind, numbers in texts.items():
        holders[kind_of == kind] = numbers
    return _unpack_pairs(keys), counts, holders, _run_lengths(times, size)


def _by_owner(keys: np.ndarray, texts: np.ndarray, edges: np.ndarray) -> list[tuple]:
    order = np.argsort(keys, kind="stable")  # texts stay ascending within a key
    keys, texts = keys[order], texts[order]
    bounds = [0, *np.searchsorted(keys, edges), len(keys)]
    width = max(1, int(texts.max(initial=0)).bit_length())
    return [_pack(keys[a:b], texts[a:b], width) for a, b in zip(bounds, bounds[1:])]


MESSAGE = "sender long, owner int, body binary"


def _message(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))], names=["sender", "owner", "body"])


def _send(owners: int, frequent: np.ndarray, edges: np.ndarray):
    """Messages of each run of texts: word pairs to their owners, and its rows of counts to any one of them."""

    def run(sender: int, rows: list, grams: list) -> pa.RecordBatch:
        keys, texts, halves = (np.concatenate(c) for c in zip(*grams))
        half = np.packbits(halves).tobytes()
        sent = [(sender, owner, pickle.dumps((half, body))) for owner, body in enumerate(_by_owner(keys, texts, edges)) if body[0][0]]
        return _message([(sender, sender % owners, pickle.dumps(zlib.compress(pickle.dumps(pa.Table.from_batches(rows)), 1))), *sent])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender, rows, grams, held, size = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_PER_SENDER):
                for part in text_slices(batch.slice(start, TEXTS_PER_SENDER), 2, SLICE_BYTES):
                    if rows and (size >= WORDS_PER_SENDER or held + part.num_rows > TEXTS_PER_SENDER):
                        yield run(sender, rows, grams)
                        sender, rows, grams, held, size = sender + 1, [], [], 0, 0
                    data, offsets = text_buffers(part.column(2))
                    columns = [part.column(0), part.column(1), *map(pa.array, _counts(data, offsets))]
                    rows.append(pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", *COUNTS]))
                    words, texts = text_words(data, offsets)
                    halves = np.array([zlib.crc32(data[a:b]) & 1 for a, b in zip(offsets, offsets[1:])], bool)
                    grams.append((_pairs(words, texts, frequent), (texts + held).astype(np.uint16), halves))
                    held, size = held + part.num_rows, size + len(words)
        if rows:
            yield run(sender, rows, grams)

    return send


def _trial(documents: DataFrame, size: int, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of frequent words, and the pairs at which the owners' ranges begin, by a few of the texts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, texts = text_words(*text_buffers(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (words, texts.astype(np.int64))], names=["words", "texts"])

    few = documents.select(F.substring("text", 1, 20_000).alias("text")).sample(min(1.0, TRIAL_BYTES / max(size, 1)), seed=1)
    found = [(np.frombuffer(r.words, np.uint64), np.frombuffer(r.texts, np.int64)) for r in few.mapInArrow(read, "words binary, texts binary").collect()]
    words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in found)]), return_counts=True)
    often = np.argsort(-counts, kind="stable")[: FREQUENT - 1]
    frequent = np.concatenate((np.zeros(1, np.uint64), np.sort(words[often[counts[often] > 1]])))
    keys = np.sort(np.concatenate([np.zeros(1, np.uint64), *(_pairs(w, t, frequent) for w, t in found)]))
    return frequent, keys[np.arange(1, owners) * len(keys) // owners]


def _different(parts: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate([np.zeros(0, np.uint64), *parts]))
    return values[np.diff(values, prepend=~values[:1]) != 0]


def _grams(messages: Iterable[tuple]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """An owner's messages unpacked, its different pairs, and how often each is in either half of the texts.

    Of each message: the sender, the places of its pairs among all, in how many texts each is, these texts, their halves, and how often it is in each.
    """
    unpacked = [(sender, np.unpackbits(np.frombuffer(half, np.uint8)), *_unpack(body)) for sender, (half, body) in messages]
    keys = _different([m[2] for m in unpacked])
    totals, grams = np.zeros((2, len(keys)), np.int64), []
    while unpacked:
        sender, half, own, holders, texts, times = unpacked.pop()
        place, halves = np.searchsorted(keys, own).astype(np.int32), half[texts]
        for i in range(2):
            totals[i, place] += np.add.reduceat(times * (halves == i), np.cumsum(holders) - holders)
        grams.append((sender, place, holders, texts, halves, times))
    return grams, keys, totals


def _times_found(totals: np.ndarray, most: int) -> np.ndarray:
    """For both halves, how many are found once, twice, and so on."""
    return np.array([[(half == k).sum() for k in range(1, most + 1)] for half in totals])


def _followed(keys: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of sorted pairs, the place of each pair's, and for both halves: their pairs, and the different ones found once, twice and more often."""
    first = keys >> np.uint64(32)
    new = np.diff(first, prepend=first[:1] + np.uint64(1)) != 0
    starts = np.flatnonzero(new)
    sums = np.array([[np.add.reduceat(x, starts, dtype=np.int64) for x in (half, half == 1, half == 2, half > 2)] for half in totals])
    return first[starts], np.cumsum(new) - 1, sums


def _second_words(keys: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Second words of pairs, ordered by the owner that counts what comes before them; the place of each pair's; where each owner's begin."""
    words, place = np.unique(keys & np.uint64(0xFFFFFFFF), return_inverse=True)
    owner = words % np.uint64(owners)
    order = np.argsort(owner, kind="stable")
    moved = np.empty(len(order), np.int32)
    moved[order] = np.arange(len(order))
    return words[order], moved[place], np.searchsorted(owner[order], np.arange(owners + 1))


def _place(owner: int) -> int:
    return owner


def _ask(owners: int):
    """An owner tells how many different words come before each second word in its range, and what it knows of the whole model."""
    def ask(part: Iterator[tuple]) -> Iterator[tuple]:
        part = [(owner, sender, pickle.loads(body)) for owner, (_, sender, body) in part]
        _, keys, totals = _grams((sender, body) for _, sender, body in part if not isinstance(body, bytes))
        if not len(keys):
            return
        first, _, sums = _followed(keys, totals)
        # other ranges may have more pairs of the first and the last of these words
        ends = [(int(first[i]), sums[:, :, i]) for i in {0, len(first) - 1}]
        yield 0, ("known", None, ("pairs", _times_found(totals, 4), ends))
        words, place, bounds = _second_words(keys, owners)
        before = np.array([np.bincount(place, half > 0, len(words)) for half in totals])
        for to, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b > a:
                yield to, ("asked", part[0][0], (int(b - a), rice_encode(words[a:b] // np.uint64(owners)), _pack_sums(before[:, a:b])))

    return ask


def _tell(part: Iterator[tuple]) -> Iterator[tuple]:
    """Adds up how many different words come before each word, and answers the owners that asked."""
    asked = []
    for me, (kind, owner, body) in part:
        if kind == "known":
            yield 0, (kind, None, body)
        else:
            asked.append((owner, rice_decode(body[1], body[0]), _unpack_sums(body[2])))
    if asked:
        words = _different([own for _, own, _ in asked])
        totals = np.zeros((2, len(words)))
        for _, own, before in asked:
            totals[:, np.searchsorted(words, own)] += before
        yield 0, ("known", None, ("words", _times_found(totals, 4), np.array([[half.sum(), (half > 0).sum()] for half in totals])))
        for owner, own, _ in asked:
            yield owner, ("before", me, _pack_sums(totals[:, np.searchsorted(words, own)]))


def discounts(found: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, by how many are found once, twice, three and four times."""
    if found.all():
        share = found[0] / (found[0] + 2 * found[1])
        off = np.array([0, *(k - (k + 1) * share * found[k] / found[k - 1] for k in (1, 2, 3))])
        if (off >= 0).all() and (off <= np.arange(4)).all():
            return off
    return np.array([0, 0.5, 1, 1.5])  # too few texts to tell


def _whole_model(known: list[tuple]) -> tuple:
    """Of both halves: discounts of pairs and of words, an unknown word's share and all different pairs; and the counts of words that several owners may have."""
    pairs, words, sizes, ends = np.zeros((2, 4)), np.zeros((2, 4)), np.zeros((2, 2)), {}
    for kind, found, more in known:
        if kind == "words":
            words, sizes = words + found, sizes + more
        else:
            pairs = pairs + found
            for word, sums in more:
                ends[word] = ends.get(word, 0) + sums
    off = np.array([discounts(w) for w in words])
    taken = off[:, 1] * words[:, 0] + off[:, 2] * words[:, 1] + off[:, 3] * (sizes[:, 1] - words[:, 0] - words[:, 1])
    # what is taken off the words goes to all alike, an unknown one among them
    unknown = np.where(sizes[:, 0] > 0, taken / (sizes[:, 1] + 1), 1)
    return np.array([discounts(p) for p in pairs]), off, unknown, np.maximum(sizes[:, 0], 1), ends


def _log_chances(keys: np.ndarray, totals: np.ndarray, before: np.ndarray, model: tuple) -> np.ndarray:
    """By either half's counts: log chance of each pair's second word by itself, and after the first one."""
    pair_off, word_off, unknown, size, ends = model
    first, place, sums = _followed(keys, totals)
    for i in {0, len(first) - 1}:
        sums[:, :, i] = ends[int(first[i])]
    chances = np.zeros((2, 2, len(keys)), np.float32)
    for i in range(2):
        alone = (before[i] - word_off[i][np.minimum(before[i], 3).astype(np.int8)] + unknown[i]) / size[i]
        known = sums[i, 0] > 0
        taken = np.where(known, pair_off[i, 1:] @ sums[i, 1:], 1)
        after = totals[i] - pair_off[i][np.minimum(totals[i], 3)] + taken[place] * alone
        chances[i] = np.log(alone), np.log(after / np.maximum(sums[i, 0], 1)[place])
    return chances


def _share(owners: int, model: tuple):
    """An owner's answers: each sender's texts with their shares of the log chances by the other half's counts."""
    def share(part: Iterator[tuple]) -> Iterator[tuple]:
        answers, grams = {}, []
        for _, (kind, sender, body) in part:
            if kind == "before":
                answers[sender] = _unpack_sums(body)
            elif kind == "texts":
                body = pickle.loads(body)
                if isinstance(body, bytes):
                    yield sender, -1, pickle.dumps(body)
                else:
                    grams.append((sender, body))
        if not grams:
            return
        grams, keys, totals = _grams(grams)
        before = np.concatenate([answers[i] for i in sorted(answers)], axis=1)[:, _second_words(keys, owners)[1]]
        chances = _log_chances(keys, totals, before, model)
        for sender, place, holders, texts, halves, times in grams:
            place = np.repeat(place, holders)
            sums = np.array([np.bincount(texts, times * chances[1 - halves, i, place]) for i in range(2)], np.float32)
            held = sums.any(0)
            yield sender, 0, pickle.dumps((len(held), np.packbits(held).tobytes(), _pack_sums(sums[:, held])))

    return share


def _finish(answers: pa.Table) -> pa.Table:
    """A sender adds up the answers: its rows with the log chances of their words, each by itself and after the one before."""
    rows, sums = None, np.zeros((2, TEXTS_PER_SENDER))
    for body in map(pickle.loads, answers.column("body").to_pylist()):
        if isinstance(body, bytes):
            rows = pickle.loads(zlib.decompress(body))
        else:
            held = np.unpackbits(np.frombuffer(body[1], np.uint8), count=body[0])
            sums[:, np.flatnonzero(held)] += _unpack_sums(body[2])
    for name, values in zip(("one", "two"), sums[:, : len(rows)]):
        rows = rows.append_column(name, pa.array(values))
    return rows.cast(SUMMED)


SUMMED_COLUMNS = f"doc_id long, lang string, {', '.join(f'{name} long' for name in COUNTS)}, one double, two double"
SUMMED = pa.schema(
    [("doc_id", pa.int64()), ("lang", pa.string()), *((name, pa.int64()) for name in COUNTS), ("one", pa.float64()), ("two", pa.float64())]
)


def measure_texts(documents: DataFrame) -> DataFrame:
    """Counts and log perplexities of every text; texts without a word have no perplexity."""
    spark = documents.sparkSession
    ship_package(spark)
    shared_root(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = size // BYTES_PER_OWNER + 1
    sent = documents.select("doc_id", "lang", "text").mapInArrow(_send(owners, *_trial(documents, size, owners)), MESSAGE)
    # two jobs read these messages; as an RDD they are sent only once
    messages = sent.rdd.map(lambda r: (r.owner, ("texts", r.sender, bytes(r.body)))).partitionBy(owners, _place)
    told = messages.mapPartitions(_ask(owners)).partitionBy(owners, _place).mapPartitions(_tell).partitionBy(owners, _place)
    model = _whole_model(told.filter(lambda r: r[1][0] == "known").map(lambda r: r[1][2]).collect())
    shares = spark.createDataFrame(told.union(messages).mapPartitions(_share(owners, model)), MESSAGE, verifySchema=False)
    summed = shares.groupBy("sender").applyInArrow(_finish, SUMMED_COLUMNS).checkpoint()
    own = F.when(F.col("n_words") > 0, F.col("n_words"))
    return summed.select("doc_id", "lang", *COUNTS, (-F.col("one") / own).alias("log_perplexity"), (-F.col("two") / own).alias("log_pair_perplexity"))


def judge_documents(documents: DataFrame, spread: float = 5.0, least: float = 0.1) -> DataFrame:
    """Counts, perplexities and verdict for every document.

    ``documents`` needs doc_id, text and lang. ``base_failed``: under 50 words,
    or more than half of the words in repeated 3-word windows. Among the others,
    a language's band reaches ``spread`` median absolute deviations (``least``
    at least) of the log perplexity to either side of its median; null is a
    language of its own. The perplexity of words after the one before has only
    the upper bound: it tells words out of order. Null and empty texts count 0
    throughout and fail.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measure_texts(documents).withColumn("base_failed", failed)
    sound = measured.where("not base_failed")
    names = ("log_perplexity", "log_pair_perplexity")
    middle = sound.groupBy(F.col("lang").alias("band_lang")).agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"{n}_median") for n in names))
    same = F.col("lang").eqNullSafe(F.col("band_lang"))
    reach = [
        spread * F.greatest(F.percentile_approx(F.abs(F.col(n) - F.col(f"{n}_median")), 0.5, 1000), F.lit(least / spread)) for n in names
    ]
    one, two = (F.first(f"{n}_median") for n in names)
    bands = (
        sound.join(sized_broadcast(middle), same)
        .groupBy("band_lang")
        .agg((one - reach[0]).alias("low"), (one + reach[0]).alias("high"), (two + reach[1]).alias("pair_high"))
    )
    within = F.col("log_perplexity").between(F.col("low"), F.col("high")) & (F.col("log_pair_perplexity") <= F.col("pair_high"))
    return measured.join(sized_broadcast(bands), same, "left").select(
        "doc_id", *COUNTS, "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
        F.exp("low").alias("lower_bound"),
        F.exp("high").alias("upper_bound"),
        F.exp("log_pair_perplexity").alias("pair_perplexity"),
        F.exp("pair_high").alias("pair_upper_bound"),
    )
