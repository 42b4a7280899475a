"""Top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def rank_top_n(
    df: DataFrame, count: int, order: Sequence[str | Column], rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows sorted by ``order``, with a 1-based ``rank_col`` as the first column.

    Each task keeps only its local top ``count`` rows, and the unpartitioned window sees just ``count`` rows in total.
    """
    return (
        df.orderBy(*order)
        .limit(count)
        .select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )
