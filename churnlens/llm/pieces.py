"""SentencePiece BPE encoding and decoding by backtracking over longest matches.

A BPE result is the one sequence of pieces in which every two neighbours are
compatible: merging their joined characters again gives just these two.  So a
word can be encoded without replaying all its merges.  One Aho-Corasick pass
lists the pieces that match at each position; the encoder takes the longest
that is compatible with the piece before it, steps back where none is, and
marks positions from which no way leads on in a bit field, so that none is
tried twice.

Pieces never reach over a space except as a run of spaces, so a text is
encoded word by word, and frequent words are remembered.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ..sources.tables import read_table
from .memory import Memory

SPACE = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
#: A word with the spaces before it, a line break, or spaces at the end of a line.
WORD = re.compile(r" *[^ \n]+|\n| +")


class PieceCodec:
    """Encodes and decodes as the SentencePiece library does with the same BPE model.

    Supports models with byte fallback, a space put before the text and no
    further normalisation; others are refused.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError("only BPE models with byte fallback, a leading space and no normalisation are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any(SPACE in piece.lstrip(SPACE) or SPACE * 2 in piece and piece.strip(SPACE) or "\n" in piece
               for piece in self.ids):
            raise ValueError("a piece reaches over a space or a line break")
        self.id_text = {piece: str(i) for piece, i in self.ids.items()}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = [0] * 256
        #: What the decimal text of an id stands for.
        self.output = {}
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                self.output[str(i)] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == NORMAL:
                self.output[str(i)] = p.piece.replace(SPACE, " ").encode()
            else:
                self.output[str(i)] = b" \xe2\x81\x87 " if p.type == UNKNOWN else b""
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        #: A piece's longest proper prefix that is a piece as well.
        self.shorter = {}
        for piece in self.automaton:
            prefix = next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.automaton), None)
            if prefix:
                self.shorter[piece] = prefix
        #: Whether merging the characters of two pieces again gives these two.
        self.pairs = Memory(lambda pair: self.merge(pair[0] + pair[1]) == [*pair])
        self.words = Memory(self.word_ids)

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the neighbours with the best score, leftmost first, until none joins."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.scores:
                    heapq.heappush(queue, (-self.scores[joined], left, joined))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, left, joined = heapq.heappop(queue)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def split(self, word: str) -> list[str]:
        """The pieces of a text without inner spaces; characters outside the vocabulary stand alone."""
        n = len(word)
        longest = [1] * n
        for end, length in self.automaton.iter(word):  # by falling start for each end, so the longest stays
            longest[end - length + 1] = length
        pairs, path, at = self.pairs, [], 0
        failed = 0  # bit i: no way leads on from position i
        piece = word[:longest[0]] if n else ""
        while at < n:
            end = at + len(piece)
            if not failed >> end & 1 and (not path or pairs[path[-1], piece]):
                path.append(piece)
                at = end
                piece = word[at:at + longest[at]] if at < n else ""
                continue
            while piece not in self.shorter:
                failed |= 1 << at
                piece = path.pop()
                at -= len(piece)
            piece = self.shorter[piece]
        return path

    def word_ids(self, word: str) -> str:
        """The ids of a word with the spaces before it, joined by commas."""
        spaces = len(word) - len(word.lstrip(" "))
        marked = word.replace(" ", SPACE)
        if spaces > 1:  # only the last space can join the word; the others merge among themselves, after all else
            pieces = self.split(marked[spaces - 1:]) if spaces < len(word) else []
            joined = bool(pieces) and pieces[0] != SPACE
            pieces = self.merge(SPACE * (spaces - joined)) + (pieces if joined else pieces[1:])
        else:
            pieces = self.split(marked)
        known = self.id_text
        return ",".join([known.get(p) or ",".join([str(self.bytes[b]) for b in p.encode()]) for p in pieces])

    def encode(self, text: str | None) -> str:
        """The decimal ids of a whole text, joined by commas; no ids for an empty or null text."""
        if not text:
            return ""
        return ",".join(map(self.words.__getitem__, WORD.findall(" " + text.replace(SPACE, " "))))

    def decode(self, ids: str) -> str:
        """The text of comma-joined ids, without the space that encoding puts first."""
        if not ids:
            return ""
        text = b"".join(map(self.output.__getitem__, ids.split(","))).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per model and worker process."""
    return PieceCodec(model)


def load_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded(text: str, model: bytes) -> Column:
    """The token ids of each text as an array; null texts count as empty."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encode_one = codec(model).encode
        return pd.Series([np.fromstring(ids, dtype=np.int32, sep=",") if (ids := encode_one(t)) else np.zeros(0, np.int32)
                          for t in texts], dtype=object)

    return encode(F.col(text))


def round_trip(text: str, model: bytes) -> Column:
    """Per text: number of ids, SHA-256 of the comma-joined ids, SHA-256 of the text decoded from them."""

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def encode_and_decode(texts: pd.Series) -> pd.DataFrame:
        own = codec(model)
        rows = []
        for text in texts:
            ids = own.encode(text)
            rows.append((ids.count(",") + bool(ids), sha256(ids.encode()).hexdigest(), sha256(own.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return encode_and_decode(F.col(text))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every document."""
    docs = read_table(spark, tables, "documents")
    return docs.select("doc_id", round_trip("text", load_model()).alias("t")).select("doc_id", "t.*")


def encode_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, token_ids) for every row of ``docs``."""
    return docs.select(key, encoded(text, model).alias("token_ids"))
