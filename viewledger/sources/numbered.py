"""Filter wide rows without shuffling them.

Rows are materialized with a unique ID. Joins and aggregations run on the IDs and a few narrow
columns, and the result is applied to the saved files as a bitmask with one bit per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from viewledger.sources.scratch import Scratch

ROW_ID_COLUMN = "saved_row"


class NumberedRows:
    """Materialized `rows` with a `ROW_ID_COLUMN` that is unique even across duplicate rows."""

    def __init__(self, df: DataFrame, scratch: Scratch):
        self._scratch = scratch
        self.rows = scratch.save(
            df.withColumn(ROW_ID_COLUMN, monotonically_increasing_id())
        )

    def pick(self, row_ids: DataFrame) -> DataFrame:
        """Return each row whose ID is in `row_ids` once. Spark broadcasts the bitmasks if they fit."""
        block = shiftright(ROW_ID_COLUMN, 6)
        bit = expr(f"shiftleft(1L, int({ROW_ID_COLUMN} & 63))")
        blocks = row_ids.dropna(subset=ROW_ID_COLUMN).groupBy(block.alias("row_block"))
        masks = self._scratch.save(blocks.agg(bit_or(bit).alias("row_mask")))
        is_set = (block == col("row_block")) & (bit.bitwiseAND(col("row_mask")) != 0)
        return self.rows.join(masks, is_set, "left_semi")
