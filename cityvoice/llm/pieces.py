"""Encode texts with a SentencePiece BPE model, and decode them again.

Merging pairs of pieces in the order of their scores has one result, and a
sequence of pieces is that result exactly when every two neighbours are: merging
the two together again must give the same two pieces. So a word can be encoded
from left to right. An Aho-Corasick automaton finds the longest piece at each
place; if it does not go with its left neighbour, the next shorter one is tried,
and a place from which nothing fits is marked in a bitfield and not tried again.

Pieces never run across the start of a word, so words are encoded one at a
time and remembered while a worker lives; those not used for long are forgotten
at the end of a partition.
"""

from __future__ import annotations

import codecs
import re
from array import array
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cityvoice.llm.batches import Memory, map_columns

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
NEVER = float("inf")  # cost of merging a pair that is no piece
KEPT = 300_000  # words, and pairs of pieces, that a worker remembers at least

codecs.register_error("replace_each_byte", lambda e: ("�", e.start + 1))


class PieceModel:
    """Encoder and decoder for a serialized BPE model with byte fallback that keeps texts as they are."""

    def __init__(self, serialized: bytes):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        model.ParseFromString(serialized)
        rules, trainer = model.normalizer_spec, model.trainer_spec
        if trainer.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only BPE models without text normalisation are supported")
        self.prefix, self.end = SPACE if rules.add_dummy_prefix else "", trainer.eos_id
        self.costs = {p.piece: -p.score for p in model.pieces if p.type in (NORMAL, USER_DEFINED)}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED) and self.merged(p.piece) == [p.piece]}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.surface = [p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        for i, p in enumerate(model.pieces):
            if p.type in (BYTE, CONTROL, UNKNOWN):
                self.surface[i] = {BYTE: bytes.fromhex(p.piece[3:5]) if p.type == BYTE else b"", CONTROL: b"", UNKNOWN: trainer.unk_surface.encode()}[p.type]
        self.controls = {i for i, p in enumerate(model.pieces) if p.type == CONTROL}
        self.leading = {i for p, i in self.ids.items() if p.startswith(SPACE)}
        self.widest = max(map(len, self.ids), default=1)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.words = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n+")
        self.fits = Memory(lambda pair: self.merged(pair[0] + pair[1]) == [*pair], KEPT)
        self.shorter = Memory(lambda p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None))
        self.packed = Memory(lambda word: array("i", self.encode_word(word)).tobytes(), KEPT)

    def merged(self, text: str) -> list[str]:
        """Plain merging: the pair with the best score first, the leftmost of equals."""
        parts, cost = list(text), self.costs.get
        costs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < NEVER:
            i = costs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]  # only the pairs on either side have changed
            if i:
                costs[i - 1] = cost(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = cost(parts[i] + parts[i + 1], NEVER)
        return parts

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word; a character without a piece becomes its UTF-8 bytes."""
        ids, fits, shorter, longest = self.ids, self.fits, self.shorter, self.automaton.iter_long
        if word in ids:
            return [ids[word]]
        out: list[int] = []
        pieces: list[str] = []
        start = at = 0
        failed = 0  # bit by place, counted from start
        # the longest pieces one after another are right for most of a word
        ahead = {end + 1 - len(piece): piece for end, (_, piece) in longest(word)}
        while at < len(word):
            piece = ahead.get(at)
            if piece is None:
                end, (before, piece) = next(longest(word[at : at + self.widest]), (0, (-1, None)))
                if end != before:  # no piece starts here
                    out += [*map(ids.__getitem__, pieces), *(self.byte_ids[b] for b in word[at].encode())]
                    pieces, failed = [], 0
                    start = at = at + 1
                    continue
            while failed and failed >> (at + len(piece) - start) & 1 or pieces and not fits[pieces[-1], piece]:
                piece = shorter[piece]
                while piece is None:
                    failed |= 1 << (at - start)
                    last = pieces.pop()
                    at -= len(last)
                    piece = shorter[last]
            pieces.append(piece)
            at += len(piece)
        return out + [*map(ids.__getitem__, pieces)]

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers, an end id last."""
        words = self.words.findall(self.prefix + text.replace(" ", SPACE)) if text else ()
        return b"".join(map(self.packed.__getitem__, words)) + array("i", [self.end]).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; a byte that is part of no character becomes U+FFFD."""
        runs = [ids[: -1 if ids[-1:] == [self.end] else None]]
        if not self.controls.isdisjoint(runs[0]):  # bytes on either side of one form no character together
            runs = [[*run] for control, run in groupby(runs[0], self.controls.__contains__) if not control]
        joined = [b"".join(map(self.surface.__getitem__, run)) for run in runs]
        if self.prefix and runs and runs[0] and runs[0][0] in self.leading:
            joined[0] = joined[0][1:]
        return "".join(run.decode("utf-8", "replace_each_byte") for run in joined)


_MODELS: dict[bytes, PieceModel] = {}


def piece_model(serialized: bytes) -> PieceModel:
    """The model, built once in each process."""
    if serialized not in _MODELS:
        _MODELS.clear()
        _MODELS[serialized] = PieceModel(serialized)
    return _MODELS[serialized]


def encode_and_decode(documents: DataFrame, model_file: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    ``documents`` needs doc_id and text; ``model_file`` is read on the driver.
    Returns one row per input row: doc_id, ids (the end id last) and decoded.
    Null counts as an empty text, whose ids are the end id alone.
    """
    with open(model_file, "rb") as file:
        serialized = documents.sparkSession.sparkContext.broadcast(file.read())

    def function(part: pa.RecordBatch) -> list:
        model = piece_model(serialized.value)
        packed = [model.encode(t or "") for t in part.column(1).to_pylist()]
        ids = np.frombuffer(b"".join(packed), np.int32)
        ends = np.cumsum([0, *map(len, packed)]) // 4
        decoded = [model.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
        return [part.column(0), pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids)), decoded]

    def shrink() -> None:
        model = piece_model(serialized.value)
        model.fits.shrink()
        model.packed.shrink()

    return map_columns(documents.select("doc_id", "text"), function, "doc_id long, ids array<int>, decoded string", at_end=shrink)
