"""Near-duplicate search against brute force, archives against what was written."""

import gzip
import os
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from churnlens.llm import buckets, lattice, simhash, warc
from churnlens.llm.components import connected_components


def groups(n, near):
    """The smallest reachable item of each of 0..n-1, by trying all pairs."""
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if near(i, j) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (None, 5), (2, 1)]
    frame = spark.createDataFrame(links, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {200: 200}
    assert connected_components(frame.limit(0), "a", "b").count() == 0


def test_every_small_difference_leaves_a_mask_untouched():
    masks = simhash.masks()
    rng = random.Random(0)
    for _ in range(3000):
        changed = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(mask & changed == 0 for mask in masks)


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    text = "A b\tC d\x0be é F"
    words = ["a", "b", "c", "d", "e", "é", "f"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(4)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(9999)}" for _ in range(300)] for _ in range(6)]
    texts = [None, "", "one", "one"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    prints = [simhash.fingerprint(t) for t in texts]
    want = groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want
    kept = simhash.one_per_group(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want)) and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_buckets_are_compared_in_blocks(spark):
    n = 300
    entries = spark.range(n).selectExpr("id % 2 AS bucket", "id AS item")
    met = []
    for cell in _by_cell(buckets.cells(entries, "item", block=20).collect()):
        assert len(cell) <= 2 * 20 * 2
        crossing = len({r.own for r in cell}) > 1
        met += [tuple(sorted((a.item, b.item))) for k, a in enumerate(cell) for b in cell[:k]
                if (a.own != b.own if cell[0].first != cell[0].second else not crossing)]
    assert len(met) == len(set(met)) == 2 * (n // 2) * (n // 2 - 1) // 2


def _by_cell(rows):
    out = {}
    for r in rows:
        out.setdefault((r.bucket, r.first, r.second), []).append(r)
    return out.values()


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(8, 64))
    vectors = [c + rng.normal(size=64) * 0.2 * rng.random() for c in centres for _ in range(15)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    odd = [(300, None, 1), (301, [], 1), (302, [0.0] * 64, 1), (303, [float("nan")] * 64, 1), (304, [None] * 64, 1), (305, rows[0][1], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: r for r in lattice.near_duplicates(frame).collect()}
    unit = np.array([np.float32(v) for _, v, _ in rows], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in rows])[:, None] == [r[2] for r in rows])
    group = groups(len(rows), lambda i, j: near[i, j])
    for i, (key, _, _) in enumerate(rows):
        assert (got[key].n_links, got[key].component_id) == (near[i].sum() - 1, rows[group[i]][0])
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k, _, _ in odd)
    assert lattice.near_duplicates(frame.limit(0)).count() == 0


def test_archives_keep_every_page(spark, scratch_dir):
    pages = [(1, "u1", "same"), (2, "u2\n", "same"), (3, None, None), (4, "u4", ""), (5, "u5", "é" * 100_000), (6, "u6", "same")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.register(spark)
    warc.page_records(frame).write.format("warc").mode("append").save(scratch_dir)
    back = spark.read.format("warc").load(scratch_dir)
    got = {r.record_id: r for r in back.collect()}
    name = "<urn:page:{}>".format
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {name(1): name(6), name(2): name(6), name(3): name(4)}
    assert bytes(got[name(5)].payload).decode() == pages[4][2] and got[name(2)].payload_bytes == 4
    assert back.where("record_type = 'revisit'").count() == 3
    assert back.where("record_id IN ('<urn:page:5>')").count() == 1
    assert all(r.payload is None for r in spark.read.format("warc").option("payload", "false").load(scratch_dir).collect())
    assert warc.page_records(frame, least_bytes=5).where("record_type = 'revisit'").count() == 0


def test_archives_from_elsewhere_can_be_read(spark, scratch_dir):
    record = warc._record({"record_id": "<urn:page:9>", "record_type": "response", "url": "u", "payload_digest": None,
                           "payload_bytes": None, "refers_to": None, "payload": b"body"})
    with open(os.path.join(scratch_dir, "other.warc.gz"), "wb") as file:
        file.write(gzip.compress(record) + gzip.compress(record))
    warc.register(spark)
    assert [bytes(r.payload) for r in spark.read.format("warc").load(scratch_dir).collect()] == [b"body"] * 2


def test_archives_of_an_empty_table(spark, scratch_dir):
    warc.register(spark)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.page_records(pages).write.format("warc").mode("append").save(scratch_dir + "/none")
    assert spark.read.format("warc").load(scratch_dir + "/none").count() == 0


def test_every_record_type_and_plain_archives_keep_their_payload(spark, scratch_dir):
    warc.register(spark)
    rows = [(f"<urn:{kind}>", kind, b"a\r\n\r\nb" * 2000) for kind in ("response", "resource", "conversion", "metadata")]
    records = spark.createDataFrame(rows, "record_id string, record_type string, payload binary").select(
        "record_id", "record_type", *[F.lit(None).cast("string").alias(c) for c in ("url", "payload_digest")],
        F.lit(None).cast("bigint").alias("payload_bytes"), F.lit(None).cast("string").alias("refers_to"), "payload")
    records.coalesce(1).write.format("warc").mode("append").save(scratch_dir + "/all")
    packed = next(f for f in os.listdir(scratch_dir + "/all") if f.endswith(".warc.gz"))
    os.mkdir(scratch_dir + "/plain")
    with gzip.open(f"{scratch_dir}/all/{packed}") as file, open(scratch_dir + "/plain/a.warc.wet", "wb") as plain:
        plain.write(file.read())
    for folder in ("all", "plain"):
        got = spark.read.format("warc").load(f"{scratch_dir}/{folder}").select("record_id", "record_type", "payload").collect()
        assert sorted(map(tuple, got)) == sorted(rows)


def test_one_document_per_group_with_any_columns(spark):
    text = "one two three four five six seven eight"
    rows = [(3, text), (1, text), (1, text), (2, "something else entirely, said once only"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "'x' AS _key", "1 AS key", "2 AS content", "3 AS copies", "4 AS fingerprint", "'y' AS doc", "'z' AS chosen_key", "5 AS _content")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_lattice_settings_fit_dimensions_and_cosine():
    """Nearly all pairs at just the wanted cosine meet, and few unrelated ones."""
    for dimensions in (32, 64, 384):
        for cosine in (0.8, 0.93):
            settings = lattice.settings(dimensions, cosine)

            def meet(at):
                a, b = (lattice.buckets(v, *settings) for v in lattice.random_pairs(dimensions, at, 2000, seed=5))
                return (a[:, :, :, None] == b[:, :, None, :]).any(axis=(1, 2, 3)).mean()

            assert meet(cosine) > 0.98 and meet(0.0) < 0.1


def test_many_entries_of_few_items_are_not_broadcast(spark):
    places = F.array(*[F.xxhash64(F.lit(k), F.col("id") % 50) for k in range(31)])
    entries = spark.range(100).select(F.explode(places).alias("bucket"), F.col("id").alias("item"))
    dealt = buckets.cells(entries, "item")
    assert "BroadcastHashJoin" not in dealt._jdf.queryExecution().executedPlan().toString()
    assert dealt.count() == 100 * 31
