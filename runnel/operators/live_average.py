"""Rolling averages that are published at once and corrected when late rows arrive.

The state of a session is its clicks, each with the average it was first
published with and the one that holds now.  A new click changes the averages
of those after it only; these are published again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from runnel.session import ship_package

CLICK_STATE = "seq int, partition int, offset long, delta long, first_avg double, avg double, corrections long"
AVERAGES = "subject long, session string, seq int, first_avg double, final_avg double, corrections long"


def correct(clicks: dict[int, list], arrived: Iterator[tuple], rows: int) -> set[int]:
    """Add one batch of ``(seq, partition, offset, delta)`` to a session; returns whose averages are new or changed.

    Of several records of a click, the one with the smallest partition and
    offset counts.  ``clicks`` maps each ``seq`` to the rest of its state.
    Only clicks less than ``rows`` after one that is new or has another value
    can have another average.
    """
    moved = set()
    for seq, partition, offset, delta in arrived:
        known = clicks.get(seq)
        if known is None:
            clicks[seq] = [partition, offset, delta, None, None, 0]
            moved.add(seq)
        elif (partition, offset) < (known[0], known[1]):
            if known[2] != delta:
                moved.add(seq)
            known[:3] = partition, offset, delta
    changed, order, reach = set(), sorted(clicks) if moved else [], 0
    for at, seq in enumerate(order):
        reach = rows if seq in moved else reach - 1
        if reach <= 0:
            continue
        values = [clicks[s][2] for s in order[max(0, at + 1 - rows):at + 1]]
        average, click = sum(values) / len(values), clicks[seq]
        if click[3] is None:
            click[3:5] = average, average
        elif click[4] != average:
            click[4:] = average, click[5] + 1
        else:
            continue
        changed.add(seq)
    return changed


class SessionAverages(StatefulProcessor):
    """Keeps the clicks of each session and publishes new and corrected averages."""

    def __init__(self, rows: int):
        self.rows = rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clicks = handle.getListState("clicks", CLICK_STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        clicks = {seq: list(rest) for seq, *rest in self.clicks.get()}
        changed: set[int] = set()
        columns = ["batch", "partition", "offset", "seq", "deltaTime"]
        arrived = [record for part in rows for record in zip(*(part[c].tolist() for c in columns))]
        arrived.sort(key=itemgetter(0, 1, 2))
        for _, batch in groupby(arrived, key=itemgetter(0)):
            changed |= correct(clicks, ((seq, partition, offset, delta) for _, partition, offset, seq, delta in batch), self.rows)
        self.clicks.put([(seq, *rest) for seq, rest in clicks.items()])
        if changed:
            yield pd.DataFrame([(*key, s, *clicks[s][3:]) for s in sorted(changed)],
                               columns=[c.split()[0] for c in AVERAGES.split(", ")])

    def close(self) -> None:
        pass


def live_averages(clicks: DataFrame, rows: int) -> DataFrame:
    """Each click's mean ``deltaTime`` over itself and up to ``rows - 1`` clicks before it, as a stream of corrections.

    ``clicks`` is a stream with ``subject``, ``session``, ``seq``, ``deltaTime``,
    the position ``partition`` and ``offset``, and ``batch``, the arrival batch
    in whose order records take effect, as a timestamp; records without one are
    left out.  A session's clicks are few, so its state is small; sessions are
    spread over all tasks.  Only these columns are shuffled and handed to
    Python, the batch as a number, which Python reads faster than a timestamp.
    """
    ship_package(clicks.sparkSession)
    needed = clicks.where(F.col("batch").isNotNull()).select(
        "subject", "session", "seq", "partition", "offset", "deltaTime", F.unix_micros("batch").alias("batch"))
    return needed.groupBy("subject", "session").transformWithStateInPandas(
        SessionAverages(rows), AVERAGES, outputMode="Update", timeMode="None")
