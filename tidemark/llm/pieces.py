"""Encodes texts with a SentencePiece BPE model, as a shortest path.

The model is compiled into a weighted transducer from characters to pieces.
Its states are the last piece written; an arc reads a piece's characters and
writes its id.  An arc has weight 0 if the model itself leaves the two pieces
apart, and infinite weight if it would merge them differently.  Merging is
local: a whole sequence is what the model gives exactly if every piece is what
the model gives next to the one before.  So the shortest path through the
input has weight 0 and is the model's own segmentation.  Characters that the
model does not know are written as their bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.session import map_texts

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Words, and arcs, that a worker remembers before it starts anew; full tables
# take about 130 and 60 MB.
WORDS_REMEMBERED = 800_000
ARCS_REMEMBERED = 500_000
# Seconds without a text after which it forgets them all.
KEPT_IDLE = 2.0
NEVER = float("-inf")
# What an arc can be: of infinite weight, of weight 0, or the end of the road:
# no piece begins with these characters.
CLOSED, OPEN, NO_FURTHER = 0, 1, 2


class Transducer:
    """A compiled model; ``encode`` and ``decode`` handle one text."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(k) for k in ids]
        special = [self.model.is_control(k) or self.model.is_unknown(k) or self.model.is_unused(k) for k in ids]
        self.byte_ids = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        written = {k: bytes([byte]) for byte, k in enumerate(self.byte_ids)}
        self.bytes_of = [written.get(k, b"" if special[k] else names[k].replace(SPACE, " ").encode()) for k in ids]
        self.ids = {names[k]: k for k in ids if not special[k] and k not in written}
        self.names = names
        self.rank = {name: self.model.get_score(k) for name, k in self.ids.items()}
        self.beginnings = {name[:k] for name in self.ids for k in range(1, len(name) + 1)}
        # Where no piece holds two characters side by side, the text can be
        # cut between them, and its parts are independent of each other.
        # Words are cut before a space, and before marks that no piece holds
        # after a letter.
        follows = {(a, b) for name in self.ids for a, b in zip(name, name[1:])}
        marks = {letter for letter in map(chr, range(128)) if not letter.isalnum()}
        while inner := {b for a, b in follows if b in marks and a not in marks and a != SPACE}:
            marks -= inner
        mark = "".join(map(re.escape, sorted(marks)))
        self.part = re.compile(f"{SPACE}+[{mark}]*[^{SPACE}{mark}]*|[{mark}]+[^{SPACE}{mark}]*|[^{SPACE}{mark}]+" if mark else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        # Ids of known parts, four bytes each.
        self.parts: dict[str, bytes] = {}
        self.arcs: dict[str, dict[str, int]] = {}
        self.known = 0
        self.merges: dict[str, list[tuple[str, str, float]] | None] = {}

    def merged(self, text: str, seen: list | None = None) -> list[str]:
        """The model's rule on a short text: merge the best-ranked pair, the
        first of equals, until no pair is a piece.  ``seen`` gets the first
        part, the last part and the rank of every merge to come."""
        parts = list(text)
        while True:
            best = max(((self.rank[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank), default=None)
            if seen is not None:
                seen.append((parts[0], parts[-1], best[0] if best else NEVER))
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]

    def steps(self, piece: str) -> list[tuple[str, str, float]] | None:
        """How the model builds a piece from its characters; None if it ends
        up with several pieces instead."""
        if piece not in self.merges:
            seen: list = []
            self.merges[piece] = seen if len(self.merged(piece, seen)) == 1 else None
        return self.merges[piece]

    def open(self, last: str, piece: str) -> bool:
        """Whether the arc from state ``last`` that writes ``piece`` has
        weight 0; the start state is the empty string.

        Follows the merges on both sides in the order of their ranks.  The arc
        is closed if at some point the parts that touch would merge first.
        """
        left, right = self.steps(last) if last else [("", "", NEVER)], self.steps(piece)
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            next_left, next_right = left[i][2], right[j][2]
            across = self.rank.get(left[i][1] + right[j][0], NEVER) if last else NEVER
            if across > next_left and across >= next_right and across > NEVER:
                return False
            if next_left >= next_right:
                if next_left == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def _arc(self, last: str, piece: str) -> int:
        """What reading ``piece`` in state ``last`` leads to."""
        self.known += 1
        if len(piece) > 1 and piece not in self.beginnings:
            return NO_FURTHER
        return OPEN if (piece in self.ids or len(piece) == 1) and self.open(last, piece) else CLOSED

    def path(self, text: str) -> list[str]:
        """The shortest path through one part.  Each position is reached with
        weight 0 by a single arc, which is all that has to be kept.  The
        furthest position is followed first, as a path of weight 0 that gets
        to the end is the only one."""
        if SPACE * 2 in text:
            # Pieces of several spaces share one rank, so they do depend on
            # what is further away.
            return self.merged(text)
        length, known = len(text), self.arcs
        reached: list[str | None] = [""] + [None] * length
        ahead = [0]
        while reached[length] is None:
            start = ahead.pop()
            last = reached[start]
            arcs = known.get(last)
            if arcs is None:
                arcs = known[last] = {}
            for end in range(start + 1, length + 1):
                piece = text[start:end]
                arc = arcs.get(piece)
                if arc is None:
                    arc = arcs[piece] = self._arc(last, piece)
                if arc:
                    if arc == NO_FURTHER:
                        break
                    reached[end] = piece
                    ahead.append(end)
        out = []
        while length:
            out.append(reached[length])
            length -= len(out[-1])
        return out[::-1]

    def encode(self, text: str) -> array:
        """The ids of a whole text."""
        parts = self.part.findall(self.model.normalize(text))
        found = list(map(self.parts.get, parts))
        if None in found:
            for k, ids in enumerate(found):
                if ids is None:
                    found[k] = array("i", chain.from_iterable(map(self._written, self.path(parts[k])))).tobytes()
                    if len(parts[k]) <= 64:
                        self.parts[parts[k]] = found[k]
            if len(self.parts) > WORDS_REMEMBERED:
                self.parts.clear()
            if self.known > ARCS_REMEMBERED:
                self.arcs.clear()
                self.known = 0
        return array("i", b"".join(found))

    def _written(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [known] if known is not None else [self.byte_ids[byte] for byte in piece.encode("utf-8", "surrogatepass")]

    def decode(self, ids: array) -> str:
        """The text of some ids, without the space that encoding put first."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


# The running timer that ends the time a compiled model is kept.
idle: list[Timer] = []


@lru_cache(1)
def compiled(model: bytes) -> Transducer:
    return Transducer(model)


@contextmanager
def borrowed(model: bytes) -> Iterator[Transducer]:
    """The compiled model, kept from one task to the next, but not for long:
    Spark gives the same Python processes to later jobs, which need the memory."""
    for timer in idle:
        timer.cancel()
    idle.clear()
    try:
        yield compiled(model)
    finally:
        idle.append(Timer(KEPT_IDLE, compiled.cache_clear))
        idle[-1].daemon = True
        idle[-1].start()


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the encoded text, and ``decoded``, the text read back.

    ``docs`` needs ``doc_id`` and ``text``; returns (doc_id, ids, decoded).
    Null and empty texts have no ids and decode to the empty string.  Texts
    without the character U+2581, which stands for a space, come back as they
    were.  ``model_file`` is read once, by the calling process.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed(model) as transducer:
            for batch in batches:
                for low in range(0, len(batch), 512):
                    part = batch.slice(low, 512)
                    found = [transducer.encode(text.as_py() or "") for text in part["text"]]
                    offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                    ids = np.frombuffer(b"".join(found), np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(map(transducer.decode, found), pa.string())],
                        ["doc_id", "ids", "decoded"])

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), encoded, "doc_id bigint, ids array<int>, decoded string")


def documents_encoded(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids and decoded text.  The model's folder defaults to
    the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, MODEL_FILE))
