"""Heavy-hitter detection using mergeable Misra-Gries summaries (Agarwal et al., 2012)."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]


def heavy_hitters(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return ids that make up more than `support` of the column's n non-null values, with a count `estimate`.

    The error bounds are deterministic: there are no false negatives, no id below 0.75 * `support` is
    returned, and estimates undercount by at most `support` * n / 4. Each partition produces a summary
    of at most 4 / `support` rows, regardless of its cardinality.
    """
    max_counters = ceil(4 / support)
    ids = df.filter(f"{column} IS NOT NULL").select(
        *named_columns(id=f"CAST({column} AS BIGINT)")
    )
    summaries = materialize(
        ids.mapInArrow(
            _make_summariser(max_counters),
            "id bigint, kept bigint, seen bigint, lost bigint",
        )
    )
    row_count, max_error = summaries.agg(
        *named_columns(seen="coalesce(sum(seen), 0)", lost="coalesce(sum(lost), 0)")
    ).first()
    return (
        summaries.filter("id IS NOT NULL")
        .groupBy(*named_columns(**{column: "id"}))
        .agg(*named_columns(estimate="sum(kept)"))
        .filter(f"estimate + {max_error} > {literal(support)} * {row_count}")
    )


def _make_summariser(max_counters: int) -> Callable[[Batches], Batches]:
    def summarise(batches: Batches) -> Batches:
        """Yield a partition's counters, plus one row with its row count (`seen`) and maximum undercount (`lost`)."""
        ids = counts = np.empty(0, np.int64)
        row_count = max_error = 0
        for batch in batches:
            row_count += batch.num_rows
            ids, inverse = np.unique(
                np.concatenate([ids, batch.column(0).to_numpy()]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, np.ones(batch.num_rows)])
            ).astype(np.int64)
            if len(ids) > max_counters:
                cutoff = int(np.partition(counts, -max_counters - 1)[-max_counters - 1])
                ids = ids[counts > cutoff]
                counts = counts[counts > cutoff] - cutoff
                max_error = max_error + cutoff
        nulls = [None] * len(ids)
        columns = {
            "id": [*ids, None],
            "kept": [*counts, None],
            "seen": [*nulls, row_count],
            "lost": [*nulls, max_error],
        }
        yield pa.record_batch(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    return summarise
