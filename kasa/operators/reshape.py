"""Pivot and unpivot between long (one row per instrument) and wide forms.

The pivot is written as conditional aggregates in a single pass, so it needs
one shuffle on the row key (``DataFrame.pivot`` would add a second job to find
the values, and leaves NULL for a missing instrument where 0 is wanted).  The
unpivot is ``stack``: a generator, no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_sum(long: DataFrame, key: str, pivot_col: str, values: Sequence[str],
              measures: dict[str, str], name: str = "{v}_{m}") -> DataFrame:
    """One row per ``key``; for each pivot value ``v`` and measure ``m`` the
    sum of ``m`` over that value's rows, 0 when there are none or only NULLs.

    ``measures`` maps measure column to its output type.
    """
    cols = []
    for v in values:
        for m, typ in measures.items():
            summed = F.sum(F.when(F.col(pivot_col) == F.lit(v), F.col(m)))
            cols.append(F.coalesce(summed, F.lit(0)).cast(typ)
                        .alias(name.format(v=v, m=m)))
    return long.groupBy(key).agg(*cols)


def unpivot(wide: DataFrame, key: Sequence[str], label: str,
            groups: dict[str, dict[str, str]]) -> DataFrame:
    """Turn column groups into rows.

    ``groups`` maps each label value to {output measure: wide column}.  Every
    wide row gives one row per label, NULLs kept, no row dropped.
    """
    key = list(key)
    measures = list(next(iter(groups.values())).keys())
    structs = [F.struct(F.lit(lbl).alias(label),
                        *[F.col(cols[m]).alias(m) for m in measures])
               for lbl, cols in groups.items()]
    return wide.select(*key, F.inline(F.array(*structs)))
