"""Token ids of a corpus in compact files: write them in key order, read them back.

    write_tokens(docs.select("doc_id", encoded("text", load_tokenizer()).alias("ids")), folder)
    read_tokens(spark, folder)          # doc_id, start, n_tokens, ids

A folder holds data files, the list of these files and nothing else that counts:
``files`` is written last, so files of failed tasks or of a write that stopped
are never read.  A data file starts with the code lengths of all ids (see
``huffman``), followed by blocks.  A block holds up to ``BLOCK_IDS`` ids of one
document, with its checkpoints, and can be decoded without any other.

The codes come from the counts of all ids in the corpus.  Documents are packed
where they are and shuffled in that form.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.tables import read_table
from ..workspace import checkpoint_root, new_run_dir
from .files import open_store, shared_uri
from .huffman import Codebook, code_lengths
from .memory import Memory

END_OF_DOCUMENT = 2
BLOCK_IDS = 1 << 16
#: Words remembered in each of two generations, about 200 bytes each.
WORDS_KEPT = 600_000
#: Where str.split() parts a text, though the library sees no white space.
CONTROLS = re.compile("[\x1c-\x1f]")
#: Ids that a task decodes or packs at once.
IDS_AT_ONCE = 1 << 19
FILE_BYTES = 64 << 20
MAGIC = b"TOKENS1\n"
#: Key, whether it is null, whether the document goes on in the next block, number of ids, bytes of checkpoints and of bits.
BLOCK = struct.Struct("<q??III")


#: How byte-level vocabularies write each byte: visible Latin-1 characters as they are, the others from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class WordTokenizer:
    """Encodes as the tokenizers library does with the same file, remembering what lies between two spaces.

    For byte-level BPE on lower-case words, with white space dropped; other
    tokenizers are refused.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        steps = [step["type"] for part in ("normalizer", "pre_tokenizer") for step in (rules[part] or {}).get("normalizers" if part == "normalizer" else "pretokenizers", [])]
        if steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or rules["pre_tokenizer"]["pretokenizers"][1]["add_prefix_space"]:
            raise ValueError("only byte-level tokenizers of lower-case words are supported")
        self.library = Tokenizer.from_str(definition)
        self.model = self.library.model
        self.words = Memory(self._piece, WORDS_KEPT)

    def _piece(self, piece: str) -> bytes:
        """The ids of a text without white space; plain words need no more than the library's merges."""
        if len(piece) > 1 and piece[-1] in ".,;:!?" and piece[-2].isalpha():
            return self.words[piece[:-1]] + self.words[piece[-1]]
        if piece.isalpha() and "Σ" not in piece and is_normalized("NFC", piece):
            lower = piece.lower()
            if lower != piece and lower.isalpha():
                return self.words[lower]
            if lower == piece:
                return array("I", [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_CHARACTERS))]).tobytes()
        return self._whole(piece)

    def _whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers; none for an empty or null text."""
        if not text:
            return b""
        if CONTROLS.search(text):
            return self._whole(text)
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def load_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's text; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoded(text: str, definition: str, end: int | None = END_OF_DOCUMENT) -> Column:
    """The token ids of each text, as little-endian 32-bit integers, with ``end`` after the last."""
    tail = b"" if end is None else struct.pack("<I", end)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        own = _tokenizer(definition)
        return pd.Series([own.encode(t) + tail for t in texts], dtype=object)

    return encode(F.col(text))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch in a row, and how many each document has."""
    offsets = np.frombuffer(column.buffers()[1], dtype="<i4")[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data.view("<u4"), np.diff(offsets) // 4


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, dtype=np.int64)
    for batch in batches:
        found = np.bincount(_flat(batch["ids"])[0])
        if len(found) > len(counts):
            counts, found = found, counts
        counts[:len(found)] += found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": used, "n": counts[used]})


_PACKED = pa.schema([("range", pa.int32()), ("key", pa.int64()), ("row", pa.int64()), ("at", pa.int64()), ("n", pa.int64()), ("packed", pa.binary())])


def _pack(batches: Iterator[pa.RecordBatch], lengths: bytes, bounds: list[int]) -> Iterator[pa.RecordBatch]:
    """Documents as packed blocks, with the range of keys that they belong to."""
    book = Codebook(np.frombuffer(zlib.decompress(lengths), dtype=np.uint8))
    for batch in batches:
        ids, counts = _flat(batch["ids"])
        no_key, row = batch["key"].is_null().to_numpy(zero_copy_only=False), batch["row"].to_numpy()
        key = batch["key"].fill_null(0).to_numpy()
        # A key that fills several ranges is dealt over them.
        low, high = np.searchsorted(bounds, key, "left"), np.searchsorted(bounds, key, "right")
        place = np.where(no_key, 0, low + row % (high - low + 1))
        pieces = np.maximum(-(-counts // BLOCK_IDS), 1)
        doc = np.repeat(np.arange(len(counts)), pieces)
        at = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * BLOCK_IDS
        sizes = np.minimum(counts[doc] - at, BLOCK_IDS)
        ends = np.cumsum(sizes)
        cuts = np.flatnonzero(np.diff(ends // IDS_AT_ONCE, prepend=0, append=-1))
        for start, end in zip([0, *cuts], [*cuts, len(doc)], strict=True):
            if start == end:
                continue
            mine = slice(start, end)
            rows = []
            for d, a, n, (bits, checkpoints) in zip(doc[mine].tolist(), at[mine].tolist(), sizes[mine].tolist(), book.pack(
                    ids[ends[start] - sizes[start]:ends[end - 1]], sizes[mine]), strict=True):
                head = BLOCK.pack(int(key[d]), bool(no_key[d]), a + n < counts[d], n, len(checkpoints), len(bits))
                rows.append((int(place[d]), None if no_key[d] else int(key[d]), int(row[d]), a, n, head + checkpoints + bits))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PACKED.types, strict=True)], schema=_PACKED)


def _write_files(batches: Iterator[pa.RecordBatch], folder: str, lengths: bytes) -> Iterator[pa.RecordBatch]:
    """Append blocks to files of this task; a document is never divided between two files."""
    store, path = open_store(folder)
    part, out, files = TaskContext.get().partitionId(), None, []
    for batch in batches:
        for n, at, packed in zip(batch["n"].to_pylist(), batch["at"].to_pylist(), batch["packed"].to_pylist(), strict=True):
            if out is None or at == 0 and out.tell() >= FILE_BYTES:
                if out is not None:
                    out.close()
                files.append({"part": part, "number": len(files), "name": f"{uuid.uuid4().hex}.tokens", "n_tokens": 0})
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{files[-1]['name']}", compression=None)
                out.write(MAGIC + struct.pack("<I", len(lengths)) + lengths)
            out.write(packed)
            files[-1]["n_tokens"] += n
    if out is not None:
        out.close()
    yield pa.RecordBatch.from_pylist(files, pa.schema([("part", pa.int64()), ("number", pa.int64()), ("name", pa.string()), ("n_tokens", pa.int64())]))


def write_tokens(tokens: DataFrame, folder: str, key: str = "doc_id", ids: str = "ids") -> None:
    """Write the ids of every row of ``tokens`` to files in ``folder``, in ascending order of ``key``.

    ``ids`` holds little-endian 32-bit integers, as ``encoded`` makes them; null
    counts as no ids.  Keys are 64-bit integers; rows without key come first,
    and rows with equal keys stay apart, in any order.  Other columns are not
    written.  An empty table makes an empty list of files.
    """
    spark = tokens.sparkSession
    checkpoint_root(spark)
    folder = shared_uri(spark, folder)
    # Encoding is the costly part, and the ids are read twice.
    kept = f"{folder}/ids"
    tokens.select(F.col(key).cast("bigint").alias("key"), F.monotonically_increasing_id().alias("row"),
                  F.coalesce(F.col(ids), F.lit(b"")).alias("ids")).write.option("compression", "zstd").parquet(kept)
    rows = spark.read.parquet(kept)
    # As many rows as the tokenizer has ids.
    counted = rows.select("ids").mapInArrow(_id_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([r["id"] for r in counted], default=0) + 1, dtype=np.int64)
    for r in counted:
        counts[r["id"]] = r["n"]
    lengths = zlib.compress(code_lengths(counts).tobytes())

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.lit([i / ranges for i in range(1, ranges)] or [1.0])
    bounds = rows.agg(F.percentile_approx("key", shares, max(10_000, 100 * ranges))).first()[0] or []
    packed = rows.mapInArrow(partial(_pack, lengths=lengths, bounds=bounds[:ranges - 1]),
                             "range int, key bigint, row bigint, at bigint, n bigint, packed binary")
    ordered = packed.repartitionById(ranges, "range").sortWithinPartitions("key", "row", "at")
    files = ordered.select("n", "at", "packed").mapInArrow(
        partial(_write_files, folder=f"{folder}/data", lengths=lengths), "part bigint, number bigint, name string, n_tokens bigint")
    files.write.parquet(f"{folder}/files")


def _read_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = open_store(folder)
    for batch in batches:
        for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist(), strict=True):
            with store.open_input_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20) as file:
                if file.read(len(MAGIC)) != MAGIC:
                    raise ValueError(f"{name} is no file of token ids")
                size, = struct.unpack("<I", file.read(4))
                book = Codebook(np.frombuffer(zlib.decompress(file.read(size)), dtype=np.uint8))
                yield from _documents(file, book, start)


def _documents(file, book: Codebook, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of a file; many small blocks are decoded together."""
    heads, blocks, held = [], [], 0
    while True:
        head = file.read(BLOCK.size)
        if head:
            key, no_key, goes_on, n, checkpoints, bits = BLOCK.unpack(head)
            steps = file.read(checkpoints)
            blocks.append((n, file.read(bits), steps))
            heads.append((None if no_key else key, goes_on, n))
            held += n
        if heads and (not head or held >= IDS_AT_ONCE and not heads[-1][1]):
            ids, at, rows, begun = book.unpack(blocks).astype("<u4"), 0, [], 0
            for key, goes_on, n in heads:
                at += n
                if not goes_on:
                    rows.append({"key": key, "start": start + begun, "n_tokens": at - begun, "ids": ids[begun:at].tobytes()})
                    begun = at
            start += at
            yield pa.RecordBatch.from_pylist(rows, _DOCUMENTS)
            heads, blocks, held = [], [], 0
        if not head:
            return


_DOCUMENTS = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids) of every document in ``folder``.

    ``start`` is the number of ids of all documents before it; ``ids`` are
    little-endian 32-bit integers.
    """
    folder = shared_uri(spark, folder)
    files = spark.read.parquet(f"{folder}/files")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    # One row per writing task, then the files of each task.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), none).alias("before"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), none)).join(parts, "part").select(
        "name", (F.col("before") + F.col("within")).alias("start"))
    return placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name").mapInArrow(
        partial(_read_files, folder=f"{folder}/data"), "key bigint, start bigint, n_tokens bigint, ids binary").withColumnRenamed("key", key)


def stored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents, read them back, and report each document's place, size and checksum."""
    docs = read_table(spark, tables, "documents")
    folder = new_run_dir(spark, "tokens")
    write_tokens(docs.select("doc_id", encoded("text", load_tokenizer()).alias("ids")), folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
