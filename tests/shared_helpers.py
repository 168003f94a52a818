"""Helpers that several test modules share."""

import math
import os

import numpy as np
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_root(), scale)


def canon(v):
    """A comparable form of a value from Spark or DuckDB."""
    if v is None:
        return ("null",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, np.floating):
        return canon(float(v))
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "year") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def rows_of(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def duck(scale: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["stored_predictions", "customer_records", "label_history", "record_messages",
              "decision_rules", "view_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables(scale)}/{t}.parquet')")
    return con


def duck_rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(canon(x) for x in r) for r in rel.fetchall()), key=repr)
