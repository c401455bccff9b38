"""Token ids of documents in compact binary files, and back.

The ids of all documents are counted, and get one Huffman code from those counts. Documents
lie in the files in order of their ids, in blocks that can be read independently of each
other. The folder holds `code` (the bits of each id's code) and `blocks`.

A block is a header (see `HEADER`), for each document its id, whether it has one, and its
number of token ids, then the bits of every stretch of `STRETCH` token ids, and the codes.
All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.frames import small_batches, staged
from holdwise.llm.huffman import HuffmanCode

ID_BYTES = 4
STRETCH = 128
BLOCK_IDS = 1 << 18
BLOCKS_PER_FILE = 64
#: Mark, part of the files (in order), ids of the part before the block, documents, stretches, bytes of codes.
HEADER = struct.Struct("<4sIQIIQ")
MARK = b"HCB1"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("n", "<u4")])

#: A blank or line end between two other characters. The tokenizer always starts anew there.
CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: What texts are made of in which each blank or line end is such a place.
EVEN = re.compile(r"\n?\S+")
#: Maybe a line end, letters that the tokenizer keeps together, and what it takes apart from them.
LETTERS = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-@\[-`{-~]\S*)?")
#: How byte-level vocabularies write a blank, and the bytes of these letters that have another sign there.
BLANK = "Ġ"
SIGNS = {byte: 162 + byte for byte in range(127, 161)} | {173: 323}
#: Bytes of text that are put together at a time.
TEXT_BYTES = 1 << 22


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.models import BPE

    tokenizer = Tokenizer.from_file(path)
    model = json.loads(tokenizer.to_str())["model"]
    options = {name: value for name, value in model.items() if value is not None and name not in {"type", "vocab", "merges"}}
    # words are looked up before they come here, so a cache of the model's own would only cost time
    tokenizer.model = BPE(model["vocab"], [tuple(pair) for pair in model["merges"]], cache_capacity=0, **options)
    return tokenizer


class TextEncoder:
    """Ids of whole texts under a byte-level BPE tokenizer, as little-endian 32-bit numbers.

    The tokenizer never joins a word with the next one, so each word, with the blank before
    it, is encoded once and then looked up. When more than `cached_words` are known, those
    not used since the time before are forgotten.
    """

    def __init__(self, path: str, cached_words: int):
        self.path, self.cached_words = path, cached_words
        self.special = [token.content for token in _tokenizer(path).get_added_tokens_decoder().values()]
        self.model = _tokenizer(path).model
        self.id_bytes = [n.to_bytes(ID_BYTES, "little") for n in range(1 + max(_tokenizer(path).get_vocab().values()))]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.line_end = self._encode(["\n"])[0]

    def _encode(self, texts: Iterable[str]) -> list[bytes]:
        encoded = _tokenizer(self.path).encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in encoded]

    def __call__(self, text: str) -> bytes:
        return self.encode(pa.array([text], pa.string()))[0]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text. A word that several of them have is looked up once."""
        if not len(texts):
            return []
        # words stand without the blank before them; a line end stays, and is a token of its own
        split = pc.split_pattern(pc.binary_join_element_wise("\n", pc.replace_substring(texts, "\n", " \n"), ""), " ")
        words, firsts = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        places = words.indices.to_numpy()
        found = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        whole = np.logical_or.reduceat(np.array([ids is None for ids in found])[places], firsts[:-1])
        found = [self.line_end if ids is None else ids for ids in found]

        sizes = np.fromiter(map(len, found), np.int32, len(found)) // ID_BYTES
        starts, sizes = (np.cumsum(sizes, dtype=np.int32) - sizes)[places], sizes[places]
        starts[firsts[:-1]] += 1  # without the line end put before each text
        sizes[firsts[:-1]] -= 1
        ends = np.cumsum(sizes, dtype=np.int32)
        taken = np.repeat(starts - ends + sizes, sizes)
        taken += np.arange(len(taken), dtype=np.int32)
        joined = np.frombuffer(b"".join(found), "<u4")[taken].tobytes()
        cuts = (ID_BYTES * np.append(0, ends)[firsts].astype(np.int64)).tolist()
        encoded = [joined[a:b] for a, b in pairwise(cuts)]

        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(whole).tolist():
            encoded[row] = self._encode_uneven(texts[row].as_py())
        return encoded

    def _encode_uneven(self, text: str) -> bytes:
        """The ids of a text with special tokens, or with other white space than single blanks
        and line ends between words."""
        if not text or any(token in text for token in self.special):
            return self._encode([text])[0]
        first, *rest = CUT.split(text)
        pieces = [piece.removeprefix(" ") for piece in rest]
        found = self._look_up(pieces)
        odd = [n for n, ids in enumerate(found) if ids is None]
        for n, ids in zip(odd, self._encode(rest[n] for n in odd), strict=True):
            found[n] = ids
        return self._encode([first])[0] + b"".join(found)

    def _look_up(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word with the blank before it; None if it has white space in it."""
        if len(self.known) > self.cached_words:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, words))
        others = {}
        for n, ids in enumerate(found):
            if ids is None:
                word = words[n]
                if ids := self.older.get(word):
                    self.known[word] = found[n] = ids
                elif parts := LETTERS.fullmatch(word):
                    found[n] = self._encode_letters(word, *parts.groups())
                elif EVEN.fullmatch(word):
                    others.setdefault(word, []).append(n)
        for (word, rows), ids in zip(others.items(), self._encode(w if w[0] == "\n" else " " + w for w in others), strict=True):
            self.known[word] = ids
            for n in rows:
                found[n] = ids
        return found

    def _encode_letters(self, word: str, line_end: str, letters: str, end: str | None) -> bytes:
        """The ids of a word that begins with letters. The tokenizer keeps them together, and
        starts anew after them, so they go straight to its model."""
        stem = line_end + letters
        ids = self.known.get(stem)
        if ids is None:
            signs = letters if letters.isascii() else letters.encode().decode("latin-1").translate(SIGNS)
            ids = b"".join([self.id_bytes[token.id] for token in self.model.tokenize(signs if line_end else BLANK + signs)])
            self.known[stem] = ids = self.line_end + ids if line_end else ids
        if end:
            # alone, an end has no blank before it, as here; a line end stands in for the word
            known = self.known.get("\n" + end)
            if known is None:
                known = self.known["\n" + end] = self._encode(["\n" + end])[0]
            self.known[word] = ids = ids + known[ID_BYTES:]
        return ids


@lru_cache(maxsize=1)
def _encoder(path: str, cached_words: int) -> TextEncoder:
    """One for all tasks of a Python worker, so that words known to one help the next."""
    return TextEncoder(path, cached_words)


def token_ids(documents: DataFrame, tokenizer: str, end_id: int, cached_words: int) -> DataFrame:
    """doc_id and the ids of each whole text with `end_id` after them: the lowest bytes of all
    ids in `low` and their other three in `high`, which compress better apart."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer, cached_words), end_id.to_bytes(ID_BYTES, "little")
        for batch in batches:
            low, high = [], []
            texts = batch["text"].fill_null("")
            pieces = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TEXT_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(pieces)) + 1).tolist(), len(texts)]
            for ids in chain.from_iterable(encoder.encode(texts[a:b]) for a, b in pairwise(cuts)):
                planes = np.frombuffer(ids + end, np.uint8).reshape(-1, ID_BYTES).T
                low.append(planes[0].tobytes())
                high.append(planes[1:].tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(low, pa.binary()), pa.array(high, pa.binary())], names=["doc_id", "low", "high"])

    small_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, low binary, high binary")


def _joined_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents of a batch, one after the other, and how many each has."""
    planes = [np.frombuffer(low.as_py() + high.as_py(), np.uint8).reshape(ID_BYTES, -1) for low, high in zip(batch["low"], batch["high"], strict=True)]
    sizes = np.array([one.shape[1] for one in planes], np.int64)
    joined = np.concatenate(planes, axis=1).astype(np.uint32)
    return joined[0] | joined[1] << 8 | joined[2] << 16 | joined[3] << 24, sizes


def _fit_code(tokens: DataFrame) -> HuffmanCode:
    """The code for all ids in `tokens`; one count per id of the vocabulary reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # all texts are encoded by now, so the words need no more memory
        total = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                counts = np.bincount(_joined_ids(batch)[0])
                shorter, longer = sorted([counts, total], key=len)
                total = longer.copy()
                total[: len(shorter)] += shorter
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    counts = tokens.select("low", "high").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = counts.toArrow().sort_by("id")
    return HuffmanCode.of_counts(table["id"].to_numpy(), table["n"].to_numpy())


def _block(part: int, before: int, documents: list[tuple]) -> bytes:
    """One block, from rows of doc_id, number of ids, bits of stretches and codes."""
    rows = np.array([(doc_id or 0, doc_id is not None, n) for doc_id, n, _, _ in documents], DOCUMENT)
    bits, codes = (b"".join(row[column] for row in documents) for column in (2, 3))
    return HEADER.pack(MARK, part, before, len(rows), len(bits) // 2, len(codes)) + rows.tobytes() + bits + codes


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, cached_words: int = 600_000
) -> None:
    """Write the ids of every whole text, each followed by `end_id`, to the new folder `path`.

    Reads doc_id and text; other columns are ignored. Files, and the documents in them, are
    in ascending order of doc_id; documents without one come first, and equal ids follow one
    another. A null text counts as empty. An empty table gives a folder without documents.
    `cached_words` trades a Python worker's memory for time and never alters the result.
    """
    spark = documents.sparkSession
    tokens = staged(token_ids(documents, tokenizer, end_id, cached_words), "token-ids", compression="zstd")
    code = _fit_code(tokens)
    lengths = pa.table({"id": code.ids, "bits": code.lengths})
    spark.createDataFrame(lengths).coalesce(1).write.parquet(f"{path}/code")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sizes = _joined_ids(batch)
            coded, n_bytes, bits = code.write(ids, sizes, STRETCH)
            columns = [batch["doc_id"], pa.array(sizes)]
            for data, widths in ((bits.astype("<u2").tobytes(), 2 * -(-sizes // STRETCH)), (coded, n_bytes)):
                ends = np.cumsum(widths)
                columns.append(pa.array([data[end - width : end] for width, end in zip(widths.tolist(), ends.tolist(), strict=True)], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "bits", "codes"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.append(row)
                size += row[1]
                if size >= BLOCK_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([_block(part, before, held)], pa.binary())], names=["value"])
                    before, held, size = before + size, [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([_block(part, before, held)], pa.binary())], names=["value"])

    order = "doc_id", F.xxhash64("low", "high")
    (
        # dealt before they are compressed, since Spark reads its input twice to find the ranges
        tokens.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(compress, "doc_id long, n long, bits binary, codes binary")
        .mapInArrow(assemble, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", BLOCKS_PER_FILE)
        .text(f"{path}/blocks")
    )


def _blocks(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, bytes]]:
    """Part, ids before, documents, bits of stretches and codes of each block of a file."""
    at = 0
    while at < len(content):
        mark, part, before, n_documents, n_stretches, n_bytes = HEADER.unpack_from(content, at)
        if mark != MARK:
            raise ValueError(f"no block starts at byte {at}")
        documents = np.frombuffer(content, DOCUMENT, n_documents, at + HEADER.size)
        at += HEADER.size + documents.nbytes
        bits = np.frombuffer(content, "<u2", n_stretches, at).astype(np.int64)
        at += 2 * n_stretches
        yield part, before, documents, bits, content[at : at + n_bytes]
        at += n_bytes + 1  # every block ends with a line end


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in files from `write_token_files`: doc_id, start (ids of all documents
    before it), n_tokens (with the end id) and ids (little-endian unsigned 32-bit numbers)."""
    table = spark.read.parquet(f"{path}/code").toArrow().sort_by("id")
    ids, lengths = table["id"].to_numpy(), table["bits"].to_numpy()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/blocks").select("content")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                found = [(part, before + int(documents["n"].sum())) for part, before, documents, _, _ in _blocks(content.as_py())]
                parts, ends = zip(*found, strict=True) if found else ([], [])
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(ends, pa.int64())], names=["part", "size"])

    # one number for each part of the files, of which there are as many as tasks that wrote them
    sizes = files.mapInArrow(measure, "part long, size long").groupBy("part").agg(F.max("size")).orderBy("part").collect()
    part_starts = dict(zip([row[0] for row in sizes], np.cumsum([0] + [row[1] for row in sizes]).tolist(), strict=False))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(ids, lengths)
        for batch in batches:
            for content in batch["content"]:
                for part, before, documents, bits, codes in _blocks(content.as_py()):
                    sizes = documents["n"].astype(np.int64)
                    found = code.read(codes, sizes, bits, STRETCH).astype("<u4").tobytes()
                    starts = np.cumsum(sizes) - sizes
                    cuts = (ID_BYTES * np.append(starts, sizes.sum())).tolist()
                    columns = [
                        pa.array(documents["doc_id"], mask=documents["has_id"] == 0),
                        pa.array(part_starts[part] + before + starts),
                        pa.array(sizes),
                        pa.array([found[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
