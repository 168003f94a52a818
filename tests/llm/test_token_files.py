"""Huffman codes against the optimum, token files against the tokenizers library."""

import os
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import tokenfiles
from churnlens.llm.huffman import LANE, Codebook, code_lengths


@pytest.mark.parametrize("counts", [[1, 1, 2, 3, 5, 8], [7, 0, 1, 1, 1], [1, 1, 1, 1, 1, 1], [100, 1, 1, 1, 1, 1]])
@pytest.mark.parametrize("longest", [3, 4])
def test_no_other_lengths_are_shorter(counts, longest):
    counts = np.array(counts)
    used = np.flatnonzero(counts)
    best = min((counts[used] * lengths).sum() for lengths in map(np.array, product(range(1, longest + 1), repeat=len(used)))
               if (0.5 ** lengths).sum() <= 1)
    lengths = code_lengths(counts, longest)
    assert (counts * lengths).sum() == best and lengths.max() <= longest and not lengths[counts == 0].any()


def test_codes_are_canonical():
    book = Codebook(np.array([2, 0, 1, 3, 3], dtype=np.uint8))
    assert book.codes.tolist() == [0b10, 0, 0b0, 0b110, 0b111]


@pytest.mark.parametrize("sizes", [[0], [1], [LANE, 0, LANE + 1, 3], [10 * LANE - 1, 5000]])
def test_blocks_decode_side_by_side(sizes):
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.zipf(1.3, sum(sizes) + 1), 70_000).astype("<u4")
    book = Codebook(code_lengths(np.bincount(ids)))
    packed = book.pack(ids[:-1], np.array(sizes))
    assert book.unpack([(n, *block) for n, block in zip(sizes, packed, strict=True)]).tolist() == ids[:-1].tolist()
    assert [book.pack(ids[:n], np.array([n]))[0] for n in sizes][0] == packed[0]


def library_ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_files_keep_every_document(spark, scratch_dir):
    rng = random.Random(1)
    words = ["Über", "don't", "ΣΑΣ", "naïve", "été", "x<|endoftext|>y", "12½", "…", "a\x1cb", "İz", "word,", " ", "\t", "ﬁ", "中文字", "'s", "a,,", "🎉!"]
    texts = [None, "", " \n", *[" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)], "long " * 150_000, "x" * 20_000]
    keys = rng.sample(range(-1000, 1000), len(texts))
    rows = list(zip(keys, texts, strict=True))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5).withColumns({"key": F.lit(1), "row": F.lit("x"), "start": F.lit(2)})
    tokenfiles.write_tokens(frame.withColumn("ids", tokenfiles.encoded("text", tokenfiles.load_tokenizer())), scratch_dir + "/tokens")
    got = {r.doc_id: r for r in tokenfiles.read_tokens(spark, scratch_dir + "/tokens").collect()}
    assert len(got) == len(rows)
    start = 0
    for (key, _), ids in sorted(zip(rows, library_ids(texts), strict=True), key=lambda x: x[0][0]):
        assert np.frombuffer(got[key].ids, dtype="<u4").tolist() == [*ids, tokenfiles.END_OF_DOCUMENT]
        assert (got[key].start, got[key].n_tokens) == (start, len(ids) + 1)
        start += len(ids) + 1


def test_odd_keys_and_empty_tables(spark, scratch_dir):
    ids = np.array([5, 6], dtype="<u4").tobytes()
    frame = spark.createDataFrame([(None, ids), (3, None), (3, ids), (3, ids), (None, None)], "doc_id bigint, ids binary")
    tokenfiles.write_tokens(frame, scratch_dir + "/odd")
    got = tokenfiles.read_tokens(spark, scratch_dir + "/odd").collect()
    assert sorted(map(str, ((r.doc_id, r.n_tokens) for r in got))) == sorted(map(str, [(None, 2), (None, 0), (3, 0), (3, 2), (3, 2)]))
    assert all(r.start <= 2 for r in got if r.doc_id is None) and sum(r.n_tokens for r in got) == 6
    tokenfiles.write_tokens(frame.limit(0), scratch_dir + "/empty")
    assert tokenfiles.read_tokens(spark, scratch_dir + "/empty").count() == 0


def test_tokenizers_that_keep_spaces_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        tokenfiles.WordTokenizer(file.read())
