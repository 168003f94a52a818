"""Reports and the pipeline over whole tables, as users run them."""

import re
import sys
from collections import Counter
from pathlib import Path

from churnlens.llm import secrets
from churnlens.sources.tables import read_table

from shared_helpers import tables

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
import corpus_pipeline

FORMS = {
    "n_assign": (r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 8),
    "n_access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "n_hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def test_secrets_are_counted_by_form(spark):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, tables("odd"), "documents").select("doc_id", "text").collect()}
    total = Counter()
    for row in secrets.secret_report(spark, tables("odd")).collect():
        for name, (form, keep) in FORMS.items():
            n = sum(map(keep, re.finditer(form, texts[row.doc_id])))
            assert row[name] == n, (row.doc_id, name)
            total[name] += n
    assert len({*total.values()}) > 1


def test_pipeline_encodes_what_it_keeps(spark):
    docs = read_table(spark, tables("sf0.001"), "documents")
    tokens = corpus_pipeline.run(spark, tables("sf0.001"))
    assert 0 < tokens.select("doc_id").distinct().count() < docs.count()
    assert tokens.where("token_ids IS NULL").isEmpty() and tokens.join(docs, "doc_id", "left_anti").isEmpty()
