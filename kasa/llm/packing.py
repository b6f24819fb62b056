"""Packing of tokenised documents into sequences of a fixed capacity.

The number of pieces of every length (at most ``capacity`` numbers) is all
that the plan needs.  Dominance reduction in the manner of Martello and Toth
first fixes small sets of pieces that are at least as good as any other way to
fill the sequence of their largest piece; best fit places what is left.  The
plan says which stretch of each length's pieces goes where, and every piece
finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from kasa.llm.numbering import number_rows
from kasa.llm.tables import documents, map_rows, save
from kasa.llm.tokens import Encoder

END_OF_DOCUMENT = 2
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


def piece_bounds(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of a document of ``n`` tokens: whole
    sequences at the end, the rest (if any) first."""
    first = n % capacity or min(n, capacity)
    return [(0, first)] + [(at, at + capacity) for at in range(first, n, capacity)]


def cut_pieces(docs: DataFrame, capacity: int, vocabulary: str) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``.

    A null or empty text is the end token alone.
    """
    def make():
        encode = Encoder(vocabulary).encode

        def run(batch):
            out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text or "")
                ids.append(END_OF_DOCUMENT)
                for k, (a, b) in enumerate(piece_bounds(len(ids), capacity)):
                    out["doc_id"].append(doc)
                    out["piece"].append(k)
                    out["start"].append(a)
                    out["length"].append(b - a)
                    out["ids_crc32"].append(zlib.crc32(ids[a:b]))
            return out
        return run

    return map_rows(docs.select("doc_id", "text"), PIECES, make)


class Plan:
    """Where the pieces of each length go: stretches of equal placements.

    Piece number ``from_number`` + i of a length lies at ``offset`` in
    sequence ``first_sequence`` + i.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.next_number = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.stretches: list[tuple[int, int, int, int]] = []
        self._reduce()
        self._best_fit()

    def _place(self, length: int, n: int, first: int, offset: int) -> None:
        self.stretches.append((length, self.next_number[length], first, offset))
        self.next_number[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]

    def _reduce(self) -> None:
        """Fix sequences that no other filling of their largest piece can beat.

        That holds for a piece that nothing fits beside; for a piece with the
        largest partner that fits, if the two fill the sequence; and for the
        same pair if no two other pieces would fit beside the first.  In each
        case any other filling could be exchanged for this one piece by piece.
        """
        for length in sorted(self.left, reverse=True):
            while length in self.left:
                room, sizes = self.capacity - length, sorted(self.left)
                alone = self.left[length] == 1
                partner = max((s for s in sizes if s <= room and not (alone and s == length)), default=None)
                if partner is None:
                    n = 1 if 2 * length <= self.capacity else self.left[length]
                    self._place(length, n, self.sequences, 0)
                elif partner == room or self._two_smallest(sizes, length) > room:
                    n = self.left[length] // 2 if partner == length else min(self.left[length], self.left[partner])
                    self._place(length, n, self.sequences, 0)
                    self._place(partner, n, self.sequences, length)
                else:
                    break
                self.sequences += n

    def _two_smallest(self, sizes: list[int], besides: int) -> int:
        """Length of the two smallest pieces other than one of ``besides``."""
        found: list[int] = []
        for s in sizes[:3]:
            found += [s] * min(2, self.left[s] - (s == besides))
        return sum(found[:2]) if len(found) > 1 else self.capacity + 1

    def _best_fit(self) -> None:
        """Longest pieces first, each into the fullest open sequence it fits."""
        rooms: dict[int, list[tuple[int, int]]] = {}  # free room: [(first sequence, how many)]
        for length in sorted(self.left, reverse=True):
            while length in self.left:
                room = min((r for r in rooms if r >= length), default=None)
                if room is None:
                    room, n = self.capacity, -(-self.left[length] // (self.capacity // length))
                    rooms[room] = [(self.sequences, n)]
                    self.sequences += n
                first, many = rooms[room].pop()
                n = min(many, self.left[length])
                if n < many:
                    rooms[room].append((first + n, many - n))
                if not rooms[room]:
                    del rooms[room]
                self._place(length, n, first, self.capacity - room)
                if room > length:
                    rooms.setdefault(room - length, []).append((first, n))


def _placements(plan: list[np.ndarray]):
    keys, starts, firsts, offsets = plan

    def run(batch):
        length = batch["length"].to_numpy().astype(np.int64)
        number = batch["_number"].to_numpy()
        at = np.searchsorted(keys, (length << 48) + number, side="right") - 1
        return {**{n: batch[n] for n in batch.schema.names},
                "sequence_id": firsts[at] + number - starts[at], "offset": offsets[at]}
    return run


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``.

    ``pieces`` has the columns of PIECES and is read more than once, so it
    should be a stored table.  An empty table gives an empty result.
    """
    counts = {n: k for n, k in pieces.groupBy("length").count().collect()}
    plan = sorted(Plan(counts, capacity).stretches)
    table = np.array(plan, np.int64).reshape(-1, 4)
    arrays = [(table[:, 0] << 48) + table[:, 1], table[:, 1], table[:, 2], table[:, 3]]
    numbered = number_rows(pieces, "length", max(counts.values(), default=1), "_number")
    placed = map_rows(numbered.select(*pieces.columns, "_number"),
                      PIECES + ", _number long, sequence_id long, offset long", partial(_placements, arrays))
    return placed.drop("_number")


def packed_sequences(docs: DataFrame, placements: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of every sequence, from whole texts and their placements."""
    def make():
        encode = Encoder(vocabulary).encode

        def run(batch):
            ids = [[*encode(t or ""), END_OF_DOCUMENT][a:a + n]
                   for t, a, n in zip(*(batch[c].to_pylist() for c in ("text", "start", "length")))]
            return {"sequence_id": batch["sequence_id"], "offset": batch["offset"], "ids": ids}
        return run

    parts = map_rows(docs.select("doc_id", "text").join(placements, "doc_id"),
                     "sequence_id long, offset long, ids array<int>", make)
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(ordered["ids"]).alias("ids"))


def pack_table(docs: DataFrame, capacity: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Tokenise, cut and pack ``docs`` (doc_id, text); one row per piece."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = save(cut_pieces(docs, capacity, vocabulary), "pieces")
    return pack(pieces, capacity).withColumn("length", F.col("length").cast("long"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_table(documents(spark, root, "doc_id", "text"))
