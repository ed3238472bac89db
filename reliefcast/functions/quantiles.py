"""Linearly interpolated quantiles of many columns per group.

``percentile`` keeps every distinct value of a group in one reducer. That is
right for small groups (an entity's dozen same-month rows) but not for a group
that may hold a third of the panel, nor for the whole-panel quantile. For
those, :func:`grouped_quantiles` with ``skewed=True`` selects the two values
around the target rank without gathering the group:

1. a mergeable sketch of each group and column brackets the target ranks
   between two values;
2. count each distinct value inside the bracket, and all values below and
   above it as one each (combined map-side), so that about a hundredth of the
   values is left to be shuffled;
3. range-partition the counts by (group, column, value), so a hot group is
   spread over many tasks in value order, and checkpoint them;
4. sum counts per task and group, and turn those sums into rank offsets;
5. a running sum inside each task plus its offset gives every value's rank
   span; keep the values whose span holds the lower or upper target rank.

The result is exact: position ``q * (n - 1)`` of the ascending values,
interpolated between its neighbours. ``approx=True``
uses ``percentile_approx`` instead, whose sketches merge in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefcast.sources.tables import ensure_checkpoint_dir

APPROX_ACCURACY = 10_000
#: A bracket reaches this share of the ranks to either side; the sketch is off by a tenth of it at most.
MARGIN = 0.005
#: Groups of up to so many values are ranked whole: in them, the margin is less than a few ranks.
RANKED_WHOLE = 2_000
#: Brackets of up to so many groups and columns are sent to every task; others are joined by group.
MOST_BRACKETS = 100_000


def _value(c: str):
    d = F.col(c).cast("double")
    return F.when(~F.isnan(d), d)


def _per_group_percentile(df, group_cols, value_cols, q, approx, accuracy):
    if approx:
        aggs = [F.percentile_approx(_value(c), q, accuracy).cast("double").alias(c) for c in value_cols]
    else:
        aggs = [F.percentile(_value(c), q).cast("double").alias(c) for c in value_cols]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def _bracketed(df: DataFrame, group_cols, value_cols, levels) -> DataFrame:
    """``(*group_cols, _col, _level, _v)``: values outside of their level's bracket are infinite."""
    low, high = ([min(1.0, max(0.0, q + side * MARGIN)) for q in levels] for side in (-1, 1))
    ends = F.array(*[F.lit(float(x)) for pair in zip(low, high) for x in pair])
    aggs = [x for i, c in enumerate(value_cols) for x in (
        F.count(_value(c)).alias(f"_n{i}"), F.percentile_approx(_value(c), ends, int(10 / MARGIN)).alias(f"_e{i}"))]
    keys = [f"_g{k}" for k in range(len(group_cols))]
    named = df.select(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)], *value_cols)
    brackets = (named.groupBy(*keys) if keys else named).agg(*aggs).checkpoint()
    values = df.select(*group_cols, *value_cols)
    if not keys:
        joined = values.crossJoin(F.broadcast(brackets))
    else:
        few = brackets.count() * len(value_cols) <= MOST_BRACKETS
        same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_cols, keys)]
        joined = values.join(F.broadcast(brackets) if few else brackets, same)

    def inside(i, c, j):
        v, ends = _value(c), F.col(f"_e{i}")
        return F.when((F.col(f"_n{i}") <= RANKED_WHOLE) | v.between(ends[2 * j], ends[2 * j + 1]), v).when(
            v < ends[2 * j], float("-inf")).when(v > ends[2 * j + 1], float("inf"))

    entries = [F.struct(F.lit(c).alias("_col"), F.lit(float(q)).alias("_level"), inside(i, c, j).alias("_v"))
               for i, c in enumerate(value_cols) for j, q in enumerate(levels)]
    return joined.select(*group_cols, F.inline(F.array(*entries))).where("_v is not null")


def rank_selected_quantiles(df: DataFrame, group_cols, value_cols, levels,
                            partitions: int | None = None) -> DataFrame:
    """Exact interpolated quantiles in long form: ``(*group_cols, column, level, value)``.

    The rank selection of the module notes, which stays distributed even when
    one group holds most rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    g = list(group_cols)
    key = [*g, "_col", "_level"]
    counts = _bracketed(df, g, list(value_cols), list(levels)).groupBy(*key, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counts.repartitionByRange(partitions, *key, "_v")
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    totals = ranged.groupBy("_pid", *key).agg(F.sum("_cnt").alias("_in_part"))
    before = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*key)
    # A null group is a group as well.
    whole_key = F.lit(True)
    for c in key:
        whole_key &= F.col(c).eqNullSafe(F.col(f"{c}_"))
    offsets = totals.select(
        F.col("_pid").alias("_pid_"), *[F.col(c).alias(f"{c}_") for c in key],
        F.coalesce(F.sum("_in_part").over(before), F.lit(0)).alias("_offset"),
        F.sum("_in_part").over(whole).alias("_n"),
    )
    running = Window.partitionBy("_pid", *key).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    spans = (ranged.withColumn("_end_local", F.sum("_cnt").over(running))
             .join(offsets, F.col("_pid").eqNullSafe(F.col("_pid_")) & whole_key)
             .withColumn("_end", F.col("_offset") + F.col("_end_local"))
             .withColumn("_start", F.col("_end") - F.col("_cnt"))
             .withColumn("_pos", F.col("_level") * (F.col("_n") - 1))
             .withColumn("_lo", F.floor("_pos"))
             .withColumn("_hi", F.ceil("_pos")))

    def in_span(rank):
        return (F.col(rank) >= F.col("_start")) & (F.col(rank) < F.col("_end"))

    picked = (spans.where(in_span("_lo") | in_span("_hi"))
              .groupBy(*key)
              .agg(F.max(F.when(in_span("_lo"), F.col("_v"))).alias("_v_lo"),
                   F.max(F.when(in_span("_hi"), F.col("_v"))).alias("_v_hi"),
                   F.first("_pos").alias("_pos"), F.first("_lo").alias("_lo")))
    value = (F.when(F.col("_pos") == F.col("_lo"), F.col("_v_lo"))
             .otherwise((F.col("_lo") + 1 - F.col("_pos")) * F.col("_v_lo")
                        + (F.col("_pos") - F.col("_lo")) * F.col("_v_hi")))
    return picked.select(*g, F.col("_col").alias("column"), F.col("_level").alias("level"),
                         value.cast("double").alias("value"))


def _rank_selected_quantiles(df, group_cols, value_cols, q, partitions):
    g = list(group_cols)
    long = rank_selected_quantiles(df, g, value_cols, [q], partitions)
    wide = long.groupBy(*g).pivot("column", list(value_cols)).agg(F.first("value"))
    return wide.select(*g, *[F.col(c).cast("double").alias(c) for c in value_cols])


def grouped_quantiles(df: DataFrame, group_cols, value_cols, q: float, approx: bool = False,
                      skewed: bool = False, accuracy: int = APPROX_ACCURACY,
                      partitions: int | None = None) -> DataFrame:
    """The ``q`` quantile of each value column per group (one row without groups).

    Nulls and NaN are skipped. ``skewed`` selects the distributed exact method
    for groups that may be too large for one task; ``approx`` the sketch.
    """
    if approx or not skewed:
        return _per_group_percentile(df, list(group_cols), list(value_cols), q, approx, accuracy)
    return _rank_selected_quantiles(df, list(group_cols), list(value_cols), q, partitions)
