"""Pack tokenised documents into windows of fixed length, online and in bounded space.

Every partition keeps a fixed number of open windows. A document goes into the window that
it fills best; when none has room, the fullest one is closed. What is still open at the end
of the partitions is merged into full windows in a second, much smaller pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.frames import small_batches, staged

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, open boolean"
ID_BYTES = 4  # ids are little-endian unsigned 32-bit numbers
PIECES_AT_ONCE = 2_000
SECOND_PASS = 1 << 62  # added to sequence ids of merged windows
MERGED_AT_ONCE = 1 << 24  # tokens left open that one task merges


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: at * ID_BYTES], self.ids[at * ID_BYTES :]
        return self._replace(ids=head), self._replace(ids=tail, start=self.start + at)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Encoder:
    """Ids of whole texts. The tokenizer never joins text across blanks and line ends, so
    words are encoded once and then looked up. When more than `cached_words` are known, those
    not used since the time before are forgotten."""

    def __init__(self, path: str, end_id: int, cached_words: int):
        self.path, self.end, self.cached_words = path, end_id.to_bytes(ID_BYTES, "little"), cached_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        if len(self.known) > self.cached_words:
            self.known, self.older = {}, self.known
        new = set(words).difference(self.known)
        if again := new & self.older.keys():
            self.known.update((word, self.older[word]) for word in again)
            new -= again
        if new:
            self.known.update(self._encode(list(new)))
        return b"".join(map(self.known.__getitem__, words)) + self.end

    def _encode(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of each word. One call for all is much faster than one for each; the
        places where ids start in the joined text tell whose they are."""
        encoded = _tokenizer(self.path).encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        starts = np.array([start for start, _ in encoded.offsets], np.int64)
        ends = np.cumsum([len(word) + 1 for word in words])
        cuts = [0, *(ID_BYTES * np.searchsorted(starts, ends)).tolist()]
        return ((word, ids[first:last]) for word, first, last in zip(words, cuts, cuts[1:], strict=False))


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int, cached_words: int) -> Encoder:
    """One for all tasks of a Python worker, so that words known to one help the next."""
    return Encoder(path, end_id, cached_words)


def pack_online(pieces: Iterable[Piece], length: int, windows: int, most_padding: int) -> Iterator[tuple[bool, list[Piece]]]:
    """Windows of at most `length` ids as lists of pieces, each with whether it is still open.

    Pieces longer than a window are cut to fill whole ones first. At most `windows` are open
    at a time. If closing the fullest would leave more than `most_padding` ids unused, it is
    first filled up with the head of the arriving piece.
    """
    room: list[int] = []
    held: list[list[Piece]] = []
    for piece in pieces:
        while piece.length >= length:
            full, piece = piece.cut(length)
            yield False, [full]
        while piece.length:
            fits = [(free, n) for n, free in enumerate(room) if free >= piece.length]
            if fits:
                free, n = min(fits)
                held[n].append(piece)
                room[n] -= piece.length
                if not room[n]:
                    yield False, held.pop(n)
                    room.pop(n)
                break
            if len(room) < windows:
                room.append(length - piece.length)
                held.append([piece])
                break
            n = room.index(min(room))
            free = room.pop(n)
            if free > most_padding:
                head, piece = piece.cut(free)
                held[n].append(head)
            yield False, held.pop(n)
    for window in held:
        yield True, window


def merge_open(pieces: Iterable[Piece], length: int) -> Iterator[list[Piece]]:
    """Windows filled to the last id by cutting; what remains at the end goes into windows
    whose lengths are powers of two, which need no padding."""
    window: list[Piece] = []
    free = length
    for piece in pieces:
        while piece.length >= free:
            head, piece = piece.cut(free)
            yield [*window, head]
            window, free = [], length
        if piece.length:
            window.append(piece)
            free -= piece.length
    rest = length - free
    while rest:
        size = 1 << (rest.bit_length() - 1)
        part, need = [], size
        while need:
            head, tail = window[0].cut(min(need, window[0].length))
            part.append(head)
            need -= head.length
            window[0:1] = [tail] if tail.length else []
        yield part
        rest -= size


def _rows(windows: Iterable[tuple[bool, list[Piece]]], first_id: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the windows' pieces, numbering the windows from `first_id`."""
    names = [field.split()[0] for field in PIECE.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary(), pa.bool_()]
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for sequence, (still_open, window) in enumerate(windows, first_id):
        offset = 0
        for piece in window:
            n = piece.length
            rows.append((piece.doc_id, piece.start, n, piece.doc_tokens, sequence, offset, piece.ids, still_open))
            offset += n
        if len(rows) >= PIECES_AT_ONCE:
            yield batch()
            rows.clear()
    yield batch()


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    length: int = 4096,
    windows: int = 32,
    most_padding: int = 64,
    cached_words: int = 600_000,
) -> DataFrame:
    """Pack all documents into windows of `length` ids of the tokenizer file `tokenizer`.

    Reads doc_id and text; other columns are ignored. Every document ends with `end_id`; a
    null text counts as empty, and equal rows are packed separately. Returns one row per
    piece: doc_id, start (its document's ids before it), length, doc_tokens (the document's
    ids with the end), sequence_id, offset (position in its window) and ids (little-endian
    unsigned 32-bit numbers). Each id lies in exactly one piece. A closed window lacks at
    most `most_padding` ids; windows shorter than that have a power of two of them.

    `cached_words` trades a Python worker's memory for time and never alters the result:
    fewer cached words are encoded anew more often.
    """

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer, end_id, cached_words)

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    ids = encode(text.as_py())
                    yield Piece(doc_id, 0, ids, len(ids) // ID_BYTES)

        yield from _rows(pack_online(pieces(), length, windows, most_padding), TaskContext.get().partitionId() << 32)

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            Piece(row["doc_id"], row["start"], row["ids"], row["doc_tokens"])
            for batch in batches
            for row in batch.to_pylist()
        )
        merged = ((False, window) for window in merge_open(pieces, length))
        yield from _rows(merged, SECOND_PASS + (TaskContext.get().partitionId() << 32))

    small_batches(documents.sparkSession)
    packed = staged(documents.select("doc_id", "text").mapInArrow(first_pass, PIECE), "packed")
    left = packed.where("open")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    merged = (
        left.repartition(1 + tokens // MERGED_AT_ONCE, "sequence_id")
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(second_pass, PIECE)
    )
    return packed.where("NOT open").unionByName(merged).drop("open")
