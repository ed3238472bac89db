"""Time split, holdout table and regression metrics.

Metrics are one aggregation per run over matched rows: every statistic
(absolute and squared error sums, the label variance, positive-row MAPE) is a
mergeable aggregate, so a run of any size is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefcast.functions.ranking import with_global_position
from reliefcast.functions.scalars import clip_at_zero, round_half_even
from reliefcast.spec import DEFAULT_SPEC, TARGET_DEFINITION, PanelSpec

HOLDOUT_CONTEXT = ["timeperiod", "district", "object_id", "mean_rain", "sum_rain",
                   "inundation_pct", "Population_affected_Total", "kits_required"]


def time_split(table: DataFrame, cutoff: str | None = None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Label every row 'train' (date before the cutoff) or 'test'.

    Only when one side would be empty, the first ``floor(0.8 n)`` rows in
    (date, entity) order train and the rest test, even within one month. That
    position comes from :func:`with_global_position`, not a global window.
    """
    cutoff = cutoff or spec.test_start
    is_train = F.col(spec.date) < F.to_date(F.lit(cutoff))
    sides = table.agg(F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("test"),
                      F.count(F.lit(1)).alias("n")).first()
    if sides["train"] > 0 and sides["test"] > 0:
        return table.withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test")))
    return share_split(table, spec.train_share, spec)


def share_split(table: DataFrame, share: float | None = None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Label the first ``floor(share * n)`` rows in (date, entity) order 'train', the rest 'test'.

    The row-share rule of :func:`time_split`, applied directly. Positions come
    from a range-partitioned numbering, so no task sorts the whole table.
    """
    share = spec.train_share if share is None else share
    n_train = int(table.count() * share)
    ranked = with_global_position(table, [spec.date, spec.entity], "_position")
    return (ranked.withColumn("split", F.when(F.col("_position") < n_train, F.lit("train"))
                              .otherwise(F.lit("test")))
            .drop("_position"))


def match_scores(scores: DataFrame, panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Scored rows joined to the clean panel row of the same entity and month.

    Adds ``_actual`` (kits) and ``_score`` (the clipped, unrounded
    prediction). Unmatched scores drop out.
    """
    ctx = panel.select(spec.entity, spec.date, *[c for c in HOLDOUT_CONTEXT if c != spec.entity])
    s = scores.select("model_run", spec.entity, spec.date, "raw_prediction")
    return (s.join(ctx, [spec.entity, spec.date], "inner")
            .withColumn("_actual", F.col(spec.target).cast("double"))
            .withColumn("_score", clip_at_zero(F.col("raw_prediction"))))


def holdout_errors(matched: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Row-level holdout table with the rounded prediction and its absolute error."""
    pred = round_half_even(F.col("_score"))
    return matched.select(
        "model_run", spec.date, *HOLDOUT_CONTEXT,
        pred.alias("predicted_kits"),
        F.abs(F.col(spec.target) - pred).cast("long").alias("absolute_error"),
    )


def _round(c: Column, digits: int) -> Column:
    return F.bround(c, digits)


def metric_columns(actual: str = "_actual", score: str = "_score") -> dict[str, Column]:
    """Aggregate expressions of the metrics record.

    R² is ``1 - SS_res / SS_tot``; with constant actuals it is 1 when every
    prediction is exact, else 0. MAPE is over rows with a positive actual,
    NaN when there are none.
    """
    a, q = F.col(actual), F.col(score)
    err = a - q
    n = F.count(F.lit(1))
    ss_res = F.sum(err * err)
    ss_tot = F.var_pop(a) * n
    # Rounding can leave equal actuals a tiny variance, so it can't tell them apart.
    r2 = (F.when(F.min(a) < F.max(a), F.lit(1.0) - ss_res / ss_tot)
          .when(F.max(F.abs(err)) == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    mape = F.avg(F.when(a > 0, F.abs(err) / a)) * 100.0
    return {
        "MAE_kits": _round(F.avg(F.abs(err)), 3),
        "RMSE_kits": _round(F.sqrt(F.avg(err * err)), 3),
        "MAPE_positive_months_percent": F.coalesce(_round(mape, 3), F.lit(float("nan"))),
        "R2_all_rows": _round(r2, 4),
        "positive_target_rows_in_test": F.count_if(a > 0).cast("long"),
        "test_rows": n.cast("long"),
    }


def regression_metrics(matched: DataFrame, keys=("model_run",)) -> DataFrame:
    """MAE, RMSE, R² and counts per run."""
    m = metric_columns()
    cols = ["MAE_kits", "RMSE_kits", "R2_all_rows", "positive_target_rows_in_test", "test_rows"]
    return matched.groupBy(*keys).agg(*[m[c].alias(c) for c in cols])


def positive_mape(matched: DataFrame, keys=("model_run",)) -> DataFrame:
    m = metric_columns()
    return matched.groupBy(*keys).agg(m["MAPE_positive_months_percent"].alias("MAPE_positive_months_percent"))


def backtest(matched: DataFrame, keys=("model_run",), spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The full metrics record per run, with the first and last matched month."""
    m = metric_columns()
    order = ["MAE_kits", "RMSE_kits", "MAPE_positive_months_percent", "R2_all_rows",
             "positive_target_rows_in_test", "test_rows"]
    return matched.groupBy(*keys).agg(
        *[m[c].alias(c) for c in order],
        F.min(spec.date).alias("test_start_date"), F.max(spec.date).alias("test_end_date"))


def split_summary(split: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Training row count, first and last test month (yyyy-MM-dd) and the target definition."""
    is_test = F.col("split") == "test"
    return split.agg(
        F.count_if(F.col("split") == "train").cast("long").alias("train_rows"),
        F.date_format(F.min(F.when(is_test, F.col(spec.date))), "yyyy-MM-dd").alias("test_start_date"),
        F.date_format(F.max(F.when(is_test, F.col(spec.date))), "yyyy-MM-dd").alias("test_end_date"),
        F.lit(TARGET_DEFINITION).alias("target_definition"),
    )


def evaluate_scores(scored: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The metrics record of test rows scored by a model (``prediction`` column)."""
    m = metric_columns(actual="_actual", score="_score")
    order = ["MAE_kits", "RMSE_kits", "MAPE_positive_months_percent", "R2_all_rows",
             "positive_target_rows_in_test", "test_rows"]
    s = (scored.withColumn("_actual", F.col(spec.target).cast("double"))
         .withColumn("_score", clip_at_zero(F.col("prediction"))))
    return s.agg(*[m[c].alias(c) for c in order])


def district_errors(matched: DataFrame, keys=("model_run",), spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per run and district: rows, actual and predicted kit totals, mean absolute and signed error.

    The signed error is prediction minus actual, so a positive bias means the
    run over-forecast that district. All aggregates combine map-side.
    """
    err = F.col("_score") - F.col("_actual")
    return matched.groupBy(*keys, spec.group).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("_actual").alias("actual_kits"),
        F.sum("_score").alias("predicted_kits"),
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err).alias("mean_error"),
    )


def allocation_hindsight(alloc: DataFrame, forecasts: DataFrame, panel: DataFrame,
                         spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """District allocations of months that have been observed, beside the kits these needed.

    The need is that of the circles which the run scored in the district, each
    counted once; ``unobserved_circles`` of them have no row in the panel. Kits
    are available if the recommendation was followed: stock plus shortage.
    """
    key = ["model_run", spec.date, spec.group]
    circles = forecasts.select(*key, spec.entity).distinct()
    needed = panel.select(spec.entity, spec.date, F.col(spec.target).alias("_kits"))
    actual = circles.join(needed, [spec.entity, spec.date], "left").groupBy(*key).agg(
        F.sum("_kits").cast("long").alias("actual_kits"),
        F.count_if(F.col("_kits").isNull()).cast("long").alias("unobserved_circles"))
    available = F.col("current_stock_kits") + F.col("shortage_kits")
    return alloc.join(actual.where("actual_kits is not null"), key).select(
        *key, "predicted_kits", "lower_bound_kits", "upper_bound_kits", "actual_kits", "unobserved_circles",
        F.col("actual_kits").between(F.col("lower_bound_kits"), F.col("upper_bound_kits")).alias("within_bounds"),
        available.alias("available_kits"), F.greatest(F.col("actual_kits") - available, F.lit(0)).cast("long").alias("unmet_kits"))


def calibrated_bounds(alloc: DataFrame, hindsight: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Bounds around each district's predicted kits that would have held in 90 % of the run's earlier district months.

    The half-width is the k-th smallest of the n absolute errors of earlier
    months, with k = 9 (n + 1) / 10 rounded up. Without enough earlier months
    the bounds are null. ``coverage`` is the share of a month's observed
    districts whose need lay within them.
    """
    month = ["model_run", spec.date]
    errors = hindsight.select("model_run", F.col(spec.date).alias("_earlier"),
                              F.abs(F.col("actual_kits") - F.col("predicted_kits")).alias("_error"))
    by_month = Window.partitionBy(*month)
    ranked = (alloc.select(*month).distinct().join(errors, "model_run").where(F.col("_earlier") < F.col(spec.date))
              .select(*month, "_error", F.row_number().over(by_month.orderBy("_error")).alias("_k"),
                      F.count("*").over(by_month).alias("_n")))
    widths = ranked.groupBy(*month).agg(
        F.max("_n").alias("calibration_rows"),
        F.max(F.when(F.col("_k") == F.ceil((F.col("_n") + 1) * 9 / 10), F.col("_error"))).alias("_half"))
    actual = hindsight.select(*month, spec.group, "actual_kits")
    p, lower, upper = (F.col(c) for c in ("predicted_kits", "lower_bound_kits", "upper_bound_kits"))
    rows = alloc.select(*month, spec.group, "predicted_kits").join(widths, month, "left").join(actual, [*month, spec.group], "left")
    rows = rows.withColumns({"lower_bound_kits": F.when(F.col("_half").isNotNull(), F.greatest(p - F.col("_half"), F.lit(0))),
                             "upper_bound_kits": p + F.col("_half")})
    rows = rows.withColumn("within_bounds", (lower <= F.col("actual_kits")) & (F.col("actual_kits") <= upper))
    rows = rows.withColumn("within_bounds", F.when(lower.isNotNull() & F.col("actual_kits").isNotNull(), F.col("within_bounds")))
    return rows.select(*month, spec.group, "predicted_kits", lower.cast("long").alias("lower_bound_kits"),
                       upper.cast("long").alias("upper_bound_kits"),
                       F.coalesce("calibration_rows", F.lit(0)).cast("long").alias("calibration_rows"), "actual_kits",
                       "within_bounds", F.avg(F.col("within_bounds").cast("int")).over(by_month).alias("coverage"))
