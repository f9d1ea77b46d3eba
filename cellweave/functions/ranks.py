"""Exact ranks and quantiles for arbitrarily large groups.

A plain window or ``percentile`` sorts an entire group in one task. Here each group is split into range
buckets on its sort key, each bucket is sorted independently, and only the bucket totals are combined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, log, rank, sqrt, when

from cellweave.functions.storage import ensure_checkpoint_dir

SUMMARY_QUANTILES = {
    "min_value": 0.0,
    "q1": 0.25,
    "median_value": 0.5,
    "q3": 0.75,
    "max_value": 1.0,
}
SUMMARY_COLUMNS = ["min_value", "q1", "median_value", "mean_value", "q3", "max_value"]


def value_bucket(value: Column, n_rows: Column) -> Column:
    """Return the log-scale bucket of a non-negative ``value`` in a group of ``n_rows``.

    Bucket width shrinks with the square root of the group size, keeping both bucket size and bucket count small.
    """
    return floor(log(value + 1e-9) * sqrt(n_rows) / 16)


def with_running_total(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order_by: list[Column | str],
    weight_col: str | None = None,
) -> DataFrame:
    """Add ``bucket`` and ``before``, the count (or ``weight_col`` sum) of preceding rows with the same non-null keys.

    Rows are ordered by ``bucket`` and then by ``order_by``, so ``bucket`` should be a coarse version of the sort key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    weight = col(weight_col) if weight_col else lit(1)
    df = df.withColumn("bucket", bucket).checkpoint()
    offset_window = Window.partitionBy(*keys).orderBy("bucket")
    offsets = (
        df.groupBy(*keys, "bucket")
        .agg(F.sum(weight).alias("amount"))
        .select(
            *keys,
            "bucket",
            (F.sum("amount").over(offset_window) - col("amount")).alias("offset"),
        )
    )
    bucket_window = (
        Window.partitionBy(*keys, "bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(offsets.hint("shuffle_hash"), [*keys, "bucket"])
        .withColumn(
            "before", col("offset") + F.sum(weight).over(bucket_window) - weight
        )
        .drop("offset")
    )


def exact_quantiles(
    values: DataFrame,
    group_sizes: DataFrame,
    keys: list[str],
    quantiles: dict[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles of a non-negative ``value`` for each row of ``group_sizes``.

    ``group_sizes`` provides each group's ``n_cells``; cells missing from ``values`` are implicit zeros. Positions
    are counted down from the largest value, so the zeros are never materialized. The result contains
    ``mean_value`` and ``n_positive`` in addition to the named ``quantiles``.
    """
    value = col("value")
    frequency = col("copies")
    n_cells = col("n_cells")
    value_counts = (
        values.filter(value > 0)
        .groupBy(*keys, "value")
        .agg(count("*").alias("copies"))
        .join(group_sizes.select(*keys, "n_cells"), keys)
    )
    ranked = (
        with_running_total(
            value_counts, keys, -value_bucket(value, n_cells), [value.desc()], "copies"
        )
        .withColumn("last", n_cells - 1 - col("before"))
        .withColumn("first", col("last") - frequency + 1)
    )

    agg_exprs = {"n_positive": F.sum(frequency), "total": F.sum(value * frequency)}
    output_exprs = {"mean_value": col("total") / n_cells}
    first, last = col("first"), col("last")
    for name, probability in quantiles.items():
        position = (n_cells - 1) * probability
        agg_exprs[f"{name}_low"] = F.max(
            when(floor(position).between(first, last), value)
        )
        agg_exprs[f"{name}_high"] = F.max(
            when(ceil(position).between(first, last), value)
        )
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        output_exprs[name] = low + (high - low) * (position % 1)

    aggregated = ranked.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return (
        group_sizes.join(aggregated, keys, "left")
        .fillna(0, list(agg_exprs))
        .select(
            *group_sizes.columns,
            "n_positive",
            *[
                when(n_cells > 0, expr).alias(name)
                for name, expr in output_exprs.items()
            ],
        )
    )


def average_rank(keys: list[str], value_col: str) -> Column:
    """Rank ``value_col`` in ascending order with ties averaged, for groups no larger than the gene catalogue."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    return (rank().over(window) + count("*").over(window)) / 2
