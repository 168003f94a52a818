"""The very first start: no history, no model, only a topic that is beginning to fill.

``bootstrap`` lands the topic's records in the background and waits for labels, up
to a limit.  The first labelled records become the history and train the first
model.  If there are none by then, a stand-in model is trained with label 0 for all
records; these invented labels are never saved.  Without any record there is no
model, and the scoring stream starts with the rules alone.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.scoring import append_history
from ..plans.training import with_default_label
from ..schema import RECORD_COLUMNS
from ..workspace import read_if_written
from .ingest import MessageIngest
from .scoring import ScoringStream

LABELLED, STAND_IN, NOTHING = "labelled", "stand-in", "nothing"


def bootstrap(stream: ScoringStream, source: DataFrame, wait: float = 60.0, pause: float = 10.0) -> str:
    """Prepare ``stream`` for its first start from the record topic ``source``; tells what the model learned from.

    Looks for labels every ``pause`` seconds for ``wait`` seconds at most.  History is
    saved under the batches in which it was read, so a scoring stream that reads the
    same batches again replaces it instead of adding to it.
    """
    folder = os.path.join(stream.state_dir, "bootstrap")
    landing = MessageIngest(stream.spark, folder)
    query = landing.start(source, os.path.join(folder, "checkpoint"), {"processingTime": f"{pause} seconds"})
    until, landed, labels = time.monotonic() + wait, None, None
    try:
        while True:
            landed = read_if_written(stream.spark, landing.records_path)
            labels = None if landed is None else landed.where(F.col("churn").isin(0, 1))
            if labels is not None and not labels.isEmpty():
                break
            labels = None
            if query.exception() is not None:
                raise query.exception()
            if time.monotonic() >= until:
                break
            time.sleep(min(pause, max(until - time.monotonic(), 0)))
    finally:
        query.stop()
    if labels is not None:
        append_history(labels.select(*RECORD_COLUMNS, "batch_id", "msg_offset"), stream.history_path)
        stream.warm_start(stream.history().where(F.col("churn").isNotNull()))
        return LABELLED
    if landed is None or landed.isEmpty():
        return NOTHING
    stream.warm_start(with_default_label(landed.select(*RECORD_COLUMNS)))
    return STAND_IN
