"""Token ids of documents in a packed binary format.

Ids are stored in the fewest bits that hold the vocabulary, one after the
other, least significant bit first. A file is

    blocks    65,536 ids each (the last may be shorter), each from a whole byte
    index     doc ids, documents' ends in ids, null flags, blocks' byte offsets
    footer    32 bytes: magic, bits, documents, blocks, byte offset of the index

so a reader finds any document's ids with two small reads and unpacks them
with numpy, without touching the rest. Files follow each other in ascending
doc_id order, and the returned list of files says where each one begins.
"""

from __future__ import annotations

import os
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import new_file, one_task_each, open_file
from shelfcast.session import stored, work_dir

BLOCK = 1 << 16
MAGIC = b"PACKIDS1"
FOOTER = struct.Struct("<8sIIQQ")
#: Ids in a file before the next one is begun.
FILE_IDS = 1 << 27
#: Words whose ids a worker remembers (about 200 MB).
REMEMBERED = 1_000_000

FILES = "part int, file_no int, path string, n_docs long, n_ids long"

# What \s matches in the tokenizer's split pattern.
_WHITE = "\t-\r \x85\xa0  -     　"
# White space other than spaces and newlines, and the NUL that marks a first word.
_ODD = re.compile("[\0\t\v-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_WORD = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as `bits`-bit numbers, padded to a whole byte."""
    if bits in (8, 16, 32):  # the same layout, without taking the bits apart
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first `n` ids of packed bytes, as uint32."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype(np.uint32)
    planes = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return planes.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class Encoder(dict):
    """Ids of texts under a byte-level BPE tokenizer file, as little-endian uint32.

    The tokenizer splits a text into words before it merges bytes, and never
    across the start of white space. So each distinct word is encoded once
    and remembered, which gives the ids of the whole text. A text that holds
    the name of one of the tokenizer's added tokens is encoded in one piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self.tokenizer.get_vocab_size()

    def __missing__(self, word: str) -> bytes:
        text = word if word[:1] == "\n" else f" {word}" if word[:1] != "\0" else word[1:]
        ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < REMEMBERED and len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """A key is a word that follows a space, or starts with a newline, or, after a NUL, stands as it is."""
        if any(name in text for name in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(text.split()) == text.count(" ") + text.count("\n") + 1 and not _ODD.search(text):  # single spaces and newlines between words only
            first, *rest = text.replace("\n", " \n").split(" ")
            return self["\0" + first] + b"".join(map(self.__getitem__, rest))
        return b"".join(self["\0" + w] for w in _WORD.findall(text))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's own encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class _File:
    def __init__(self, folder: str, bits: int):
        self.path, self.out = new_file(folder, ".ids")
        self.bits, self.waiting, self.n_waiting = bits, [], 0
        self.docs, self.ends, self.blocks, self.n = [], [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n += len(ids)
        self.docs.append(doc_id)
        self.ends.append(self.n)
        if self.n_waiting >= 16 * BLOCK:
            self.flush(self.n_waiting // BLOCK * BLOCK)

    def flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting or [np.zeros(0, np.uint32)])
        for a in range(0, n, BLOCK):
            self.blocks.append(self.out.tell())
            self.out.write(pack(ids[a : min(a + BLOCK, n)], self.bits))
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> tuple[str, int, int]:
        self.flush(self.n_waiting)
        at = self.out.tell()
        for values, kind in (([d or 0 for d in self.docs], "<i8"), (self.ends, "<u8"), ([d is None for d in self.docs], "u1"), (self.blocks, "<u8")):
            self.out.write(np.array(values, kind).tobytes())
        self.out.write(FOOTER.pack(MAGIC, self.bits, len(self.blocks), len(self.docs), at))
        self.out.close()
        return self.path, len(self.docs), self.n


class PackedFile:
    """Random access to one file: `ids(i)` are those of its i-th document."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        end = self.file.size() - FOOTER.size
        magic, self.bits, n_blocks, n_docs, at = FOOTER.unpack(self._read(end, FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"not a file of packed ids: {uri}")
        index = self._read(at, end - at)
        self.doc_ids = np.frombuffer(index, "<i8", n_docs)
        self.ends = np.frombuffer(index, "<u8", n_docs, 8 * n_docs).astype(np.int64)
        self.null = np.frombuffer(index, "u1", n_docs, 16 * n_docs).astype(bool)
        self.blocks = np.frombuffer(index, "<u8", n_blocks, 17 * n_docs)
        self.starts = np.concatenate(([0], self.ends[:-1])).astype(np.int64)
        self.kept = (0, np.zeros(0, np.uint32))

    def _read(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def span(self, a: int, b: int) -> np.ndarray:
        """Ids `a` to `b` of the file."""
        first, held = self.kept
        if not first <= a <= b <= first + len(held):
            first, last = a // BLOCK, max(a // BLOCK + 16, -(-b // BLOCK))
            n = min(int(self.ends[-1]) if len(self.ends) else 0, last * BLOCK) - first * BLOCK
            held = unpack(self._read(int(self.blocks[first]), -(-n * self.bits // 8)), self.bits, n) if n > 0 else held[:0]
            first *= BLOCK
            self.kept = first, held
        return held[a - first : b - first]

    def ids(self, i: int) -> np.ndarray:
        return self.span(int(self.starts[i]), int(self.ends[i]))


def write_token_ids(docs: DataFrame, tokenizer: str, end_id: int | None, folder: str) -> DataFrame:
    """Encode every whole text and write the ids below `folder`, in ascending doc_id order.

    docs: rows with doc_id (integer) and text; other columns are ignored.
    tokenizer: path of a byte-level BPE file on every machine.
    end_id: appended to each document; None for none.

    Returns the files in order: part, file_no, path, n_docs, n_ids and first_id
    (ids before the file). A null text is empty. Rows with a null doc_id come
    first. Rows that repeat an id follow each other, ordered by a hash of
    their text. An empty table gives no files. A text is encoded at once, so
    a task needs memory for its longest text.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    # The order needs ids alone; texts move once.
    rows = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "tie").withColumn("part", F.spark_partition_id())

    def write(batches):
        tool, end = encoder(tokenizer), np.array([] if end_id is None else [end_id], "<u4").tobytes()
        bits = max(1, int(max(tool.vocabulary - 1, end_id or 0)).bit_length())
        out, no, part = None, 0, None
        for batch in batches:
            for doc_id, text, part in zip(*(batch.column(c) for c in ("doc_id", "text", "part"))):
                out = out or _File(folder, bits)
                out.add(doc_id.as_py(), np.frombuffer(tool.encode(text.as_py()) + end, "<u4"))
                if out.n >= FILE_IDS:
                    yield _rows(FILES, [(part.as_py(), no, *out.close())])
                    out, no = None, no + 1
        if out:
            yield _rows(FILES, [(part.as_py(), no, *out.close())])

    files = stored(rows.mapInArrow(write, FILES), "token-files")
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def read_documents(files: DataFrame, derive, extra: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, and what `derive(ids)` returns as `extra` columns."""
    schema = f"doc_id long, start long, n_tokens long, {extra}"

    def read(batches):
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first_id").to_pylist()):
                file = PackedFile(path)
                for a in range(0, len(file.ends), 5000):
                    yield _rows(schema, [
                        (None if file.null[i] else int(file.doc_ids[i]), first + int(file.starts[i]), int(file.ends[i] - file.starts[i]), *derive(file.ids(i)))
                        for i in range(a, min(a + 5000, len(file.ends)))
                    ])

    return one_task_each(files.select("path", "first_id")).mapInArrow(read, schema)


def ids_crc32(ids: np.ndarray) -> tuple[int]:
    """Unsigned CRC-32 of the ids as little-endian 32-bit numbers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def stored_token_checksums(docs: DataFrame, tokenizer: str, end_id: int | None = 2) -> DataFrame:
    """Write `docs` as packed ids and read every document back: doc_id, start, n_tokens, ids_crc32."""
    files = write_token_ids(docs, tokenizer, end_id, work_dir(docs.sparkSession, "token-ids"))
    return read_documents(files, ids_crc32, "ids_crc32 long")
