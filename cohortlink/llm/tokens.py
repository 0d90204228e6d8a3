"""Write tokenised documents as length-delimited binary records, and read them back.

A file is a sequence of records in the TFRecord framing: the payload's length in
8 bytes, a masked CRC-32C of those, the payload, and its masked CRC-32C.  A payload
is a 10-byte head (see ``HEAD``) and the token ids.  A separate index names the file
and offset of every document, so that readers can take documents in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Bytes of each id, whether the document has an id of its own, and that id.
HEAD, SIZE, CHECK = "<B?q", "<Q", "<I"
HEAD_BYTES, SIZE_BYTES, CHECK_BYTES = map(struct.calcsize, (HEAD, SIZE, CHECK))
# Distinct words whose ids a worker remembers (some 200 bytes each).
KNOWN_WORDS = 1_500_000
# Words that are encoded in one go.
LEARNED_WORDS = 4096
# Bytes of ids that a reader hands over at once.
READ_BYTES = 8 << 20
INDEX_SCHEMA = "file string, offset long, doc_id long, first long, n_tokens long"


class Crc32c:
    """CRC-32C of byte strings of 4 bytes or more, a block at a time.

    A CRC is linear: each byte's part depends on its value and on how many bytes
    follow.  A table has the parts of all values at all places of a block; blocks
    are then joined by moving what came before on by one block.
    """

    BLOCK = 256
    POLYNOMIAL = 0x82F63B78

    def __init__(self) -> None:
        table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            table = np.where(table & 1, (table >> 1) ^ np.uint32(self.POLYNOMIAL), table >> 1)
        places = [table]
        for _ in range(self.BLOCK - 1):
            places.append((places[-1] >> 8) ^ table[places[-1] & 0xFF])
        self.parts = np.stack(places[::-1])
        moved = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
        for _ in range(self.BLOCK):
            moved = (moved >> 8) ^ table[moved & 0xFF]
        self.moved = moved.tolist()
        self.place = np.arange(self.BLOCK)

    def __call__(self, data: bytes) -> int:
        room = -len(data) % self.BLOCK
        padded = np.zeros(room + len(data), np.uint8)
        padded[room:] = np.frombuffer(data, np.uint8)
        padded[room:room + 4] ^= 0xFF
        a, b, c, d = self.moved
        crc = 0
        for part in np.bitwise_xor.reduce(self.parts[self.place, padded.reshape(-1, self.BLOCK)], axis=1).tolist():
            crc = a[crc & 0xFF] ^ b[crc >> 8 & 0xFF] ^ c[crc >> 16 & 0xFF] ^ d[crc >> 24] ^ part
        return crc ^ 0xFFFFFFFF

    def masked(self, data: bytes) -> bytes:
        """The checksum in the masked form that records carry."""
        crc = self(data)
        return struct.pack(CHECK, ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


class WordIds:
    """Remembers the token ids of words, as bytes.  A text's new words are encoded in one go.

    Only for tokenizers that drop white space and never join tokens across it:
    the ids of a text are then those of its words, one after the other.
    """

    def __init__(self, tokenizer: Tokenizer, code: str) -> None:
        self.tokenizer, self.code = tokenizer, code
        self.known: dict[bytes, bytes] = {}
        normalizer = tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.whole = [t.content.encode().lower() for t in tokenizer.get_added_tokens_decoder().values()]

    def _learn(self, words: list[bytes]) -> None:
        """Encode ``words`` as one text and give each the ids of the tokens that start in it."""
        written = b" ".join(words).decode()
        encoded = self.tokenizer.encode(written, add_special_tokens=False)
        ids = array(self.code, encoded.ids)
        starts = np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
        lengths = map(len, words if written.isascii() else written.split(" "))
        ends = np.cumsum(np.fromiter(lengths, np.int64, len(words)) + 1)
        edges = (np.searchsorted(starts, ends) * ids.itemsize).tolist()
        data = ids.tobytes()
        self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *edges], edges)), strict=True))

    def of(self, text: str | None) -> bytes:
        data = (text or "").encode()
        if self.lowers:
            lower = data.lower()
            # Control strings count as such only as they are written.
            if not any(w in lower for w in self.whole):
                data = lower
        words = data.split()
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set(words)
        if new:
            listed = list(new)
            for at in range(0, len(listed), LEARNED_WORDS):
                self._learn(listed[at:at + LEARNED_WORDS])
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str, end_id: int) -> WordIds:
    """One memory of words for all tasks of a Python worker; ids take 2 bytes where they fit."""
    model = Tokenizer.from_str(tokenizer)
    return WordIds(model, "H" if max(model.get_vocab_size(), end_id + 1) <= 1 << 16 else "I")


def _write_records(folder: str, tokenizer: str, end_id: int):
    """Write each partition's documents to a file of its own; yield its part of the index."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, crc = _word_ids(tokenizer, end_id), Crc32c()
        end = array(words.code, [end_id]).tobytes()
        width = len(end)
        name = f"part-{TaskContext.get().partitionId():06d}.records"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        # A retried or doubled task writes the same bytes; a whole file takes the name at once.
        draft, offset, first = f"{root}/{name}.{uuid.uuid4().hex}", 0, 0
        with store.open_output_stream(draft) as out:
            for batch in batches:
                rows = []
                for doc_id, has_id, text in zip(batch["id"], batch["has_id"], batch["text"], strict=True):
                    ids = words.of(text) + end
                    payload = struct.pack(HEAD, width, has_id, doc_id) + ids
                    size = struct.pack(SIZE, len(payload))
                    record = b"".join((size, crc.masked(size), payload, crc.masked(payload)))
                    out.write(record)
                    rows.append((name, offset, doc_id if has_id else None, first, len(ids) // width))
                    offset += len(record)
                    first += len(ids) // width
                yield pd.DataFrame(rows, columns=["file", "offset", "doc_id", "first", "n_tokens"]).astype(
                    {"doc_id": "Int64"})
        if offset:
            store.move(draft, f"{root}/{name}")
        else:
            store.delete_file(draft)
    return write


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise ``docs`` (``doc_id, text``) into record files and an index below ``folder``.

    Documents are written in ascending order of ``doc_id`` (null first, equal ids
    by text), each with ``end_id`` after its ids.  ``folder`` must be a new folder
    that all executors see.  The tokenizer must treat words apart, see
    :class:`WordIds`; its file is read here and sent along.  A null or empty text
    is its end id alone.  Repeated rows are written each.  An empty table gives an
    empty index.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").select(
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.col("doc_id").isNotNull().alias("has_id"), "text")
    index = rows.mapInPandas(_write_records(f"{folder}/data", tokenizer, end_id), INDEX_SCHEMA)
    index.write.mode("errorifexists").parquet(f"{folder}/index")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a written folder: ``file, offset, doc_id, start, n_tokens``.

    ``start`` counts the ids of all documents before, over all files.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return index.join(before, "file").select(
        "file", "offset", "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens")


def _read_records(folder: str):
    """Read the records that ``file, offset, start`` name, checking both checksums of each."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        crc, rows, size = Crc32c(), [], 0
        name, file = None, None

        def checked(n: int) -> bytes:
            data, check = file.read(n), file.read(CHECK_BYTES)
            if len(data) < n or check != crc.masked(data):
                raise ValueError(f"damaged record in {root}/{name}")
            return data

        for batch in batches:
            for part, offset, start in zip(batch["file"], batch["offset"], batch["start"], strict=True):
                if part != name:
                    name, file = part, store.open_input_file(f"{root}/{part}")
                if file.tell() != offset:
                    file.seek(offset)
                payload = checked(struct.unpack(SIZE, checked(SIZE_BYTES))[0])
                width, has_id, doc_id = struct.unpack_from(HEAD, payload)
                ids = np.frombuffer(payload, f"<u{width}", offset=HEAD_BYTES).astype("<u4").tobytes()
                rows.append((doc_id if has_id else None, start, len(ids) // 4, ids))
                size += len(ids)
                if size > READ_BYTES:
                    yield _frame(rows)
                    rows, size = [], 0
        yield _frame(rows)
    return read


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"]).astype({"doc_id": "Int64"})


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Documents that ``index`` (all or some rows of :func:`token_index`) names, from the files.

    Returns ``doc_id, start, n_tokens, ids``, the ids as little-endian unsigned
    32-bit integers.  A record that fails a checksum stops the job.
    """
    places = index.select("file", "offset", "start")
    # As many tasks as files: each row here stands for a far larger read.  Dealt by a hash
    # of the name, as Spark would drop a partitioning that the rows have and then merge tasks.
    files = max(1, places.select("file").distinct().count())
    return (places.repartition(files, F.xxhash64("file")).sortWithinPartitions("file", "offset")
            .mapInPandas(_read_records(f"{folder}/data"), "doc_id long, start long, n_tokens long, ids binary"))
