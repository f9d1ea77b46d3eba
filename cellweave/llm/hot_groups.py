"""Add group aggregates to every row, using salting for skewed groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Add the equivalent of ``agg_func(column).over(Window.partitionBy(*keys))``, salted to avoid skew.

    Pass each aggregation as ``name=(agg_func, column)``, where ``agg_func`` is ``F.min``, ``F.max`` or ``F.sum``.
    Rows are salted by ``salt_by`` and aggregated per salt. Only a group's partial aggregates, at most one per shuffle
    partition, are combined in a single task, and the result is joined back on key and salt. Keys must not be null.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)))
    subtotals = salted.groupBy(*keys, "salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        )
    )
    window = Window.partitionBy(*keys)
    totals = subtotals.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(totals, [*keys, "salt"]).drop("salt")
