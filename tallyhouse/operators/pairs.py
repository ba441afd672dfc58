"""Salted many-to-many joins that distribute large groups across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named_columns
from tallyhouse.session import get_shuffle_partitions

ROWS_PER_BLOCK = 64
BLOCKS_PER_PARTITION = 4


def join_in_blocks(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: str, spread_by: str
) -> DataFrame:
    """Inner join two DataFrames in blocks. `size` names a column on both sides with each join key's group size.

    A group can be small on disk but have a large join fan-out, which adaptive query execution cannot detect.
    Left rows are therefore hashed into blocks by `spread_by`, and right rows are replicated for each block.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_blocks = f"least(ceil({size} / {ROWS_PER_BLOCK}), {BLOCKS_PER_PARTITION * num_partitions})"
    salted_df = left.select(
        "*", *named_columns(_block=f"pmod(xxhash64({spread_by}), {num_blocks})")
    )
    replicated_df = right.select(
        "*", *named_columns(_block=f"explode(sequence(0, {num_blocks} - 1))")
    ).drop(size)
    return (
        salted_df.repartition(num_partitions, *on, "_block")
        .join(replicated_df, [*on, "_block"])
        .drop("_block")
    )
