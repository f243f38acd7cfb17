"""As-of attachment: the last right row at or before each left row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.latest import latest_per_key


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    left_id: Sequence[str] | None = None,
) -> DataFrame:
    """Attach to each left row the right row of the same keys with the greatest
    `right_time` not after `left_time`; left rows with no such row drop.

    Written as an equi-join on the keys with a `<=` residual, then the latest
    match per left row. Each key's right rows pair with every left row of the
    key, so this suits few left rows per key (one snapshot per SKU); the
    replenishment mart uses a sparse shortcut that reads only 28 days of facts.
    """
    ids = list(left_id) if left_id is not None else list(keys)
    cond = [left[k] == right[k] for k in keys] + [right[right_time] <= left[left_time]]
    joined = left.join(right, cond).select(*[left[c] for c in left.columns], *[right[c] for c in right.columns if c not in keys])
    return latest_per_key(joined, ids, [F.col(right_time).desc()])
