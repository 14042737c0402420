"""Per-key state across micro-batches with ``applyInPandasWithState``.

The caller supplies a fold over plain Python values; this module handles
Spark's side: chunked Arrow input, the state tuple, and output rows.

To keep hot keys cheap, rows are pre-aggregated inside each input
partition (``partial_sums``, a stateless ``mapInPandas``) before the
shuffle to the stateful operator, so a key's state function receives at
most one partial row per input partition and arrival batch instead of
every raw row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runnel.session import ship_package

# fold(key, batches, state) -> (rows, new_state)
#   batches: list of (batch_id, count_sum, storage_sum) in ascending batch order
#   state:   (count_total, storage_total) or None
#   rows:    list of output tuples
Fold = Callable[[tuple, list[tuple], tuple | None], tuple[list[tuple], tuple]]


def partial_sums(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """Sum ``values`` per (keys, order) within each input partition, before any shuffle."""
    group = keys + [order]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in group]
                       + [f"{v} bigint" for v in values])

    def combine(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [c.groupby(group, sort=False, dropna=False)[values].sum().reset_index()
                 for c in chunks if len(c)]
        if parts:
            merged = pd.concat(parts).groupby(group, sort=False, dropna=False)[values].sum().reset_index()
            yield merged[[*group, *values]].astype({v: "int64" for v in values})

    return df.select(*group, *values).mapInPandas(combine, schema)


def fold_by_key(df: DataFrame, keys: list[str], order: str, values: list[str], fold: Fold,
                output_schema: str, state_schema: str, output_mode: str = "update") -> DataFrame:
    """Apply ``fold`` per key to its new rows (summed per ``order``), carrying state, no timeout."""
    ship_package(df.sparkSession)
    pre = partial_sums(df, keys, order, values)

    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for chunk in chunks:
            for row in chunk[[order, *values]].itertuples(index=False):
                prev = acc.get(row[0])
                acc[row[0]] = tuple(row[1:]) if prev is None else tuple(a + b for a, b in zip(prev, row[1:]))
        batches = [(b, *acc[b]) for b in sorted(acc)]
        current = state.get if state.exists else None
        rows, new_state = fold(key, batches, current)
        state.update(new_state)
        if rows:
            yield pd.DataFrame(rows, columns=[c.strip().split(" ")[0] for c in output_schema.split(",")])

    return pre.groupBy(*keys).applyInPandasWithState(
        run, output_schema, state_schema, output_mode, GroupStateTimeout.NoTimeout)
