"""Chat formatting, quality, mixing, licences, fingerprints, secrets and tokens on small rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from churnlens.llm import chat, imatch, licenses, mixing, pieces, quality, secrets

DOCS = "doc_id bigint, text string, source string, n_chars bigint, `key` string, spans string"


def docs_of(spark, texts, source="a"):
    """Documents with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source, len(t or ""), "x", "y") for i, t in enumerate(texts)], DOCS)


def test_chats_read_back_as_they_were(spark):
    # Turns made up for the test; several hold the template's own control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "### user: \\</turn>\n"), (1, 1, "assistant", "### user: \\</turn>\n"),
             (2, None, None, None), (2, 3, "a: b\n</turn>", "\\\\### x: </turn></turn>"), (3, 0, "assistant", "\\" * 50)]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").withColumn("key", F.lit(1))
    got = {r.conv_id: r for r in chat.format_chats(rows).select(
        "conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()}
    for conv in (1, 2, 3):
        want = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in got[conv].turns] == want
        assert got[conv].learned == "".join(t for r, t in want if r == "assistant")
    assert "### user: hi\n</turn>" in got[1].formatted
    assert chat.format_chats(rows.limit(0)).count() == 0


def test_quality_learns_from_labels(spark):
    rng = random.Random(0)
    good = [" ".join(rng.choice(["river", "stone", "walk", "green"]) for _ in range(30)) for _ in range(60)]
    bad = [" ".join(rng.choice(["win$$$", "cash!!", "click>>"]) for _ in range(30)) for _ in range(60)]
    docs = docs_of(spark, good + bad + [None, "", "spam " * 20_000])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(0, 1), (121, None)], "doc_id bigint, quality int")
    model = quality.fit(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.column("text")).collect()}
    assert all((scores[i] >= 0.5) == (i < 60) for i in range(1, 120, 2))
    assert all(0 <= s <= 1 for s in scores.values()) and scores[120] == scores[121]
    assert quality.keep_good(docs, model).columns == docs.columns
    assert docs.select(quality.fit(docs, labels.limit(0)).column("text")).first()[0] == 0.5


def test_mixing_reaches_the_target_weights(spark):
    docs = docs_of(spark, [f"a {i}" for i in range(3000)]).union(docs_of(spark, [f"b {i}" for i in range(300)], "b")).union(
        docs_of(spark, [None, ""], None))
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights)
    counts = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert counts.keys() == {"a", "b"} and mixed.columns == docs.columns
    assert abs(counts["a"] - 1651) < 200 and abs(counts["b"] - 1651) < 200
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs.repartition(3), weights).collect())
    assert mixing.mix(docs.limit(0)).count() == 0
    copies = [r["count"] for r in mixed.where("source = 'b'").groupBy("doc_id").count().collect()]
    assert np.var(copies + [0] * (300 - len(copies))) == pytest.approx(5.5, rel=0.35)  # a Poisson variance is its mean


def test_a_rare_source_can_be_repeated_many_times(spark):
    docs = docs_of(spark, ["x"] * 2000).union(docs_of(spark, ["only"], "b"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    assert abs(mixing.mix(docs, weights).where("source = 'b'").count() - 1000) < 200


def test_alignment_finds_licences_with_changes(spark):
    assert licenses.align("a x b c y d".split(), "a b c z d".split()) == [(0, 0), (2, 1), (3, 2), (5, 4)]
    mit = licenses.TEMPLATES["MIT"]
    texts = [None, "", "word " * 20_000, "Not licensed.", "x\nLicensed under the\n Apache License, Version 2.0. y",
             "é " * 10 + mit.replace("hereby ", "").upper() + " end"]
    found = licenses.find_licenses(docs_of(spark, texts)).collect()
    assert [(r.doc_id, r.license) for r in found] == [(4, "Apache-2.0-notice"), (5, "MIT")]
    assert texts[4][found[0].start_char:found[0].end_char] == "Licensed under the\n Apache License, Version 2.0"
    assert found[1].start_char == 20 and found[1].coverage > 0.95


def test_similar_licences_are_told_apart():
    known = [licenses.Template(name, text, licenses.TELLING.get(name, "")) for name, text in licenses.TEMPLATES.items()]
    names = lambda text: [name for name, *_ in licenses.scan(text, known)]
    header = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
        the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
    rest = """ This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."""
    for short, name, version in [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
                                 ("LGPL-2.1", "Lesser General Public License", "2.1"), ("AGPL-3.0", "Affero General Public License", "3")]:
        assert names((header + rest).format(name, version)) == [f"{short}-or-later"]
    for name in licenses.TEXTS:
        assert names(f"before {licenses.TEXTS[name]} after") == [name]
    notices = {"Released under the BSD License.": "BSD", "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
               "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "Released under the MIT License.": "MIT",
               "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0"}
    for text, name in notices.items():
        assert [n.split("-notice")[0] for n in names(text)] == [name], text
        assert len(names(f"{text}\n" * 50)) == 50
    assert names("Released under the Example License.") == []


def test_fingerprints_tell_edited_from_other_texts(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(5000)]
    texts = [" ".join(rng.sample(words, 200)) for _ in range(300)]
    known = imatch.lexicon(docs_of(spark, texts + [None, ""]))
    assert 0 < len(known) <= 5000
    edited = [t[:2 * len(t) // 3] + o[:len(t) // 3] for t, o in zip(texts, texts[1:] + texts[:1])]
    near = [imatch.likeness(imatch.fingerprint(a, known), imatch.fingerprint(b, known)) for a, b in zip(texts, edited)]
    other = [imatch.likeness(imatch.fingerprint(a, known), imatch.fingerprint(b, known)) for a, b in zip(texts, texts[1:])]
    assert np.mean(near) > 0.3 and np.mean(other) < 0.1 and min(near) > max(other) / 2
    assert imatch.fingerprint("b a a", known) == imatch.fingerprint("a  b", known) != imatch.fingerprint(None, known) == ""
    assert len(imatch.lexicon(docs_of(spark, ["x"]).limit(0))) == 0


def test_every_term_counts_in_a_fingerprint():
    words = [f"w{i}" for i in range(3000)]
    known = np.sort(imatch.terms(" ".join(words)))
    whole = imatch.fingerprint(" ".join(words), known)
    for i in range(0, 3000, 10):
        less = imatch.fingerprint(" ".join(words[:i] + words[i + 1:]), known)
        assert less != whole and 0.9 < imatch.likeness(less, whole) < 1
    assert imatch.likeness(whole, imatch.fingerprint(" ".join(reversed(words)), known)) == 1


def test_secrets_match_plain_expressions(spark):
    # Credentials made up for the test.
    texts = ["🎉 token=tokenXYZ:abcdefgh12 token=token:abcdefgh PassWord = \"aaaabbbb\"", None, "", "AKIAAKIA1234AKIA9 AKIA12",
             "0123456789abcdef" * 3 + "g" + "0" * 32 + "é", "password: " + "f" * 40, "api_key=abcdefghi " * 500, "key Zk3v9QpLx7RtW2mNc8YbH4sDqF"]
    docs = docs_of(spark, texts)
    words = spark.createDataFrame([(w, False) for w in ("ordinary", "identifier", "container_name", "response") * 50], "string string, random boolean")
    model = secrets.train(secrets.labelled_strings(docs).where("random").union(words))
    got = secrets.find_secrets(docs, model).orderBy("doc_id").collect()
    plain = [(re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), lambda m: len(m[1]) >= 8),
             (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16), (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)]
    for row in got:
        want = sorted((m.start(), kind, m.end()) for kind, (form, keep) in enumerate(plain) for m in form.finditer(row.text or "") if keep(m))
        assert [tuple(s) for s in row.fixed] == want
    assert [tuple(s) for s in got[7].added] == [(4, 3, 30)] and not got[2].added
    masked = secrets.mask_secrets(docs, model).orderBy("doc_id").collect()
    assert masked[7].text == "key [secret]" and masked[7].n_chars == 12 and masked[1].text is None
    assert masked[5].text == "[secret]" and list(masked[5].asDict()) == docs.columns


@pytest.mark.parametrize("repeats", [0, 1, 2_000])
def test_ordinary_long_strings_are_no_secrets(spark, repeats):
    docs = docs_of(spark, ["the river runs past green stones " * repeats])
    model = secrets.train(secrets.labelled_strings(docs))
    ordinary = ["getElementsByClassNameOrId", "src/main/java/org/example", "org/apache/hadoop/hdfs/server/namenode", "=" * 20, "-" * 80,
                "HttpServletRequestWrapperFactory", "MAX_RETRANSMISSION_TIMEOUT_SECONDS", "31415926535897932384", "2024-05-17/2024-06-18",
                "unbelievably-long-headline-of-an-article", "test_reader_skips_17_broken_lines"]
    # Credentials made up for the test.
    keys = ["Zk3v9QpLx7RtW2mNc8YbH4sDqF", "q8w3zk1x0v7j5h2m9t4b", "9233A8ECF7C5B09FE5949719", "7f3a9c0be41d58f26a7c", "xqzvkjwpfhgtbmxrqcdz"]
    found = secrets.find_secrets(docs_of(spark, ordinary + keys), model).orderBy("doc_id").collect()
    assert [r.text for r in found if r.added] == keys


def test_tokens_equal_the_library(spark):
    model = pieces.load_model()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.codec(model)
    rng = random.Random(2)
    parts = ["a", "the", "in", " ", "  ", " " * 15, "\n", "\t", "é", "漢", "🎉", "▁", "12", "<s>", "ing", "aaaa", "==", "....", "\0"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        ids = library.encode(text)
        assert own.encode(text) == ",".join(map(str, ids)) and own.decode(own.encode(text)) == library.decode(ids)
    long = "word " * 30_000 + "x" * 50_000
    got = pieces.encode_documents(docs_of(spark, [None, "", long]), model).orderBy("doc_id").collect()
    assert [r.token_ids for r in got] == [[], [], library.encode(long)]
    digest = docs_of(spark, ["a b"]).select(pieces.round_trip("text", model).alias("t")).first().t
    assert digest.decoded_sha256 == hashlib.sha256(b"a b").hexdigest()
