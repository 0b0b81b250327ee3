"""Previous and next rows in a per-key ordered sequence, without gathering a key in one task.

A plain ``lag`` / ``lead`` window partitioned by key sends every row of a key to one task; one
patient monitored for months can hold a large share of a table. Here a first window is partitioned by
``(key, day)``, so a hot key spreads over its days. It finds all neighbours within a day. Only the few
rows at either end of a day can have neighbours on other days: a second window brings these of one key
together, while all other rows keep to their day. So the input is read once, and what meets in one task
follows the number of a key's active days, not of its rows.

Rows are shuffled by ``(key, day)`` explicitly. Rows that a join has brought together by key alone would also
suit the first window, and Spark would then leave a hot key in its one task.

The ordering is ``day`` (a date, NULLs excluded by the caller) then a tie-break column, ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, key: str, day: str, tie: str, cols: Sequence[str], *, lags: int = 0,
                    leads: int = 0) -> DataFrame:
    """Add ``<col>_lag<j>`` (j = 1..lags) and ``<col>_lead<j>`` (j = 1..leads) for each column in ``cols``.

    Neighbours are taken in the order (``day``, ``tie``) within ``key``; missing neighbours are NULL.
    """
    steps = {f"lag{j}": (F.lag, j) for j in range(1, lags + 1)} | {f"lead{j}": (F.lead, j) for j in range(1, leads + 1)}
    reach, payload = max(lags, leads), F.struct(*cols)
    in_day = Window.partitionBy(key, day).orderBy(tie)
    at_end = F.lag(F.lit(1), reach).over(in_day).isNull() | F.lead(F.lit(1), reach).over(in_day).isNull()
    rows = df.repartition(key, day).withColumns({"__pos": F.row_number().over(in_day), "__inner_day": F.when(~at_end, F.col(day)),
                           **{f"__{name}": step(payload, j).over(in_day) for name, (step, j) in steps.items()}})

    # The ends of a day hold `reach` rows each, so the nearest rows of an end are next to it here as well.
    across = Window.partitionBy(key, "__inner_day").orderBy(day, "__pos")
    found = rows.withColumns({f"__{name}": F.coalesce(f"__{name}", step(payload, j).over(across)) for name, (step, j) in steps.items()})
    return found.select(*df.columns, *(F.col(f"__{name}.{c}").alias(f"{c}_{name}") for name in steps for c in cols))
