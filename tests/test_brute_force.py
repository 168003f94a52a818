"""Jobs without reference SQL, checked against plain-Python versions on the odd tables."""

import json
import math

import pyarrow.parquet as pq

from churnlens.plans import scoring, training
from churnlens.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

from shared_helpers import tables


def _usable(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def test_assemble_features_matches_python(spark):
    root = tables("odd")
    hist = pq.read_table(f"{root}/label_history.parquet").to_pylist()
    medians = {}
    for c in NUMERIC_FEATURES:
        vals = sorted(float(r[c]) for r in hist if _usable(r[c]))
        medians[c] = vals[(len(vals) + 1) // 2 - 1]
    order = {}
    for c in CATEGORICAL_FEATURES:
        counts = {}
        for r in hist:
            if r[c] is not None:
                counts[r[c]] = counts.get(r[c], 0) + 1
        ranked = sorted(counts, key=lambda v: (-counts[v], v.encode("utf-8")))
        order[c] = {v: i for i, v in enumerate(ranked)}

    def expected(r):
        out = [float(r[c]) if _usable(r[c]) else medians[c] for c in NUMERIC_FEATURES]
        for c in CATEGORICAL_FEATURES:
            block = [0.0] * len(order[c])
            if r[c] in order[c]:
                block[order[c][r[c]]] = 1.0
            out += block
        return out

    want = sorted((r["customer_id"] or "", r["batch_id"], json.dumps(expected(r))) for r in hist)
    got = sorted((r.customer_id or "", r.batch_id, json.dumps([float(x) for x in r.features]))
                 for r in training.assemble_features(spark, root).collect())
    assert got == want


def test_history_append_matches_python(spark):
    root = tables("odd")
    from test_messages import brute_decode

    msgs = sorted(pq.read_table(f"{root}/record_messages.parquet").to_pylist(), key=lambda r: r["msg_offset"])
    want = []
    for pos, m in enumerate(msgs):
        reason, rec = brute_decode(m["value"])
        if reason is None and rec["churn"] in (0, 1):
            want.append((m["msg_offset"], pos // 5000, rec["customer_id"], rec["churn"]))
    got = sorted((r.msg_offset, r.batch_id, r.customer_id, r.churn)
                 for r in scoring.history_append(spark, root).collect())
    assert got == sorted(want)
