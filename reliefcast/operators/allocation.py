"""From circle scores to district kit needs, bounds, risk, stock and shortage.

Scores arrive one row per circle and month (from the model or stored runs).
They are clipped at zero and rounded half to even, rolled up per
``(run, month, district)``, and judged against the other districts of the
same run and month. Every rule is a column expression; the per-run scalars
(holdout MAE, risk thresholds) are small keyed tables joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefcast.functions.scalars import clip_at_zero, round_half_even
from reliefcast.spec import (
    ACTION_SHORTAGE, ACTION_SUFFICIENT, DEFAULT_SPEC, FORECAST_NOTE, PLAYBOOK_HIGH_COVERED,
    PLAYBOOK_HIGH_SHORTAGE, PLAYBOOK_LOW, PLAYBOOK_MEDIUM, PanelSpec,
)

RUN = "model_run"
P = "predicted_kits"

ENTITY_OUTPUT_COLUMNS = [
    "date", "timeperiod", "district", "object_id", "latitude", "longitude", "mean_rain",
    "sum_rain", "inundation_pct", "sum_population", "forecast_scenario",
]

ALLOCATION_COLUMNS = [
    "date", "timeperiod", "district", "forecast_scenario", "latitude", "longitude",
    "revenue_circles", "mean_rain", "sum_rain", "inundation_pct", "population", P,
    "lower_bound_kits", "upper_bound_kits", "risk_level", "current_stock_kits",
    "shortage_kits", "recommended_action", "forecast_note",
]


def entity_predictions(scored: DataFrame, score_col: str = "raw_prediction") -> DataFrame:
    """Whole-kit prediction per scored row: clipped at 0, halves to even."""
    return scored.withColumn(P, round_half_even(clip_at_zero(F.col(score_col)))).drop(score_col)


def group_rollup(entity_preds: DataFrame, keys=(RUN, "date"), spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """District totals per run and month.

    Means are unweighted over rows; the population sum skips nulls and is 0
    when all are null. The numeric aggregates and the distinct circle count
    are hash aggregates that combine map-side, so a hot district is reduced
    before the shuffle. Labels and coordinates agree within a district; they
    are taken from their deduplicated set (a handful of rows per district,
    the smallest if they ever differ) and joined back on the same keys.
    """
    k = [c for c in keys if c in entity_preds.columns]
    g = [*k, spec.group]
    numbers = entity_preds.groupBy(*g).agg(
        F.count_distinct(spec.entity).alias("revenue_circles"),
        F.avg("mean_rain").alias("mean_rain"),
        F.sum("sum_rain").alias("sum_rain"),
        F.avg("inundation_pct").alias("inundation_pct"),
        F.coalesce(F.sum(spec.population), F.lit(0.0)).alias("population"),
        F.sum(P).cast("long").alias(P),
    )
    label_cols = [spec.period, "forecast_scenario", "latitude", "longitude"]
    pick = Window.partitionBy(*g).orderBy(*[F.col(c).asc_nulls_last() for c in label_cols])
    labels = (entity_preds.select(*g, *label_cols).distinct()
              .withColumn("_pick", F.row_number().over(pick)).where(F.col("_pick") == 1).drop("_pick"))
    return numbers.join(labels, g).select(
        *g, *label_cols, "revenue_circles", "mean_rain", "sum_rain", "inundation_pct", "population", P)


def risk_thresholds(groups: DataFrame, keys=(RUN, "date"), spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """q40 and q75 of the positive district predictions per run and month; 1 when none."""
    k = [c for c in keys if c in groups.columns]
    lo, hi = spec.risk_quantiles
    positive = F.when(F.col(P) > 0, F.col(P).cast("double"))
    return groups.groupBy(*k).agg(
        F.count(positive).cast("long").alias("positive_districts"),
        F.coalesce(F.percentile(positive, lo), F.lit(1.0)).cast("double").alias("q40"),
        F.coalesce(F.percentile(positive, hi), F.lit(1.0)).cast("double").alias("q75"),
    )


def bounds_columns(mae: str = "_mae") -> dict[str, Column]:
    """Prediction minus and plus the MAE column, halves to even; the lower bound at least 0."""
    p = F.col(P).cast("double")
    mae = F.col(mae)
    return {
        "lower_bound_kits": F.greatest(round_half_even(p - mae), F.lit(0).cast("long")),
        "upper_bound_kits": round_half_even(p + mae),
    }


def risk_column(q40: str = "q40", q75: str = "q75") -> Column:
    """Low at or below 0, then High from q75, Medium from q40, else Low."""
    p, q40, q75 = F.col(P), F.col(q40), F.col(q75)
    return (F.when(p <= 0, F.lit("Low")).when(p >= q75, F.lit("High"))
            .when(p >= q40, F.lit("Medium")).otherwise(F.lit("Low")))


def stock_column(spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """35% of the prediction, as a binary floating-point product, halves to even, at least 250."""
    return F.greatest(F.lit(spec.stock_floor).cast("long"),
                      round_half_even(F.lit(float(spec.stock_ratio)) * F.col(P).cast("double")))


def shortage_columns() -> dict[str, Column]:
    short = F.greatest(F.col(P) - F.col("current_stock_kits"), F.lit(0).cast("long")).cast("long")
    return {
        "shortage_kits": short,
        "recommended_action": F.when(short > 0, F.lit(ACTION_SHORTAGE)).otherwise(F.lit(ACTION_SUFFICIENT)),
        "forecast_note": F.lit(FORECAST_NOTE),
    }


def playbook_column() -> Column:
    risk, short = F.col("risk_level"), F.col("shortage_kits")
    return (F.when((risk == "High") & (short > 0), F.lit(PLAYBOOK_HIGH_SHORTAGE))
            .when(risk == "High", F.lit(PLAYBOOK_HIGH_COVERED))
            .when(risk == "Medium", F.lit(PLAYBOOK_MEDIUM))
            .when(risk == "Low", F.lit(PLAYBOOK_LOW)))


def run_mae(groups: DataFrame, runs: DataFrame | None, keys, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Attach the holdout MAE of each row's run as ``_mae``; the default when unknown."""
    if runs is None or RUN not in keys:
        return groups.withColumn("_mae", F.lit(float(spec.default_mae)))
    mae = runs.select(RUN, F.col("MAE_kits").alias("_mae_run")).dropDuplicates([RUN])
    return (groups.join(mae, RUN, "left")
            .withColumn("_mae", F.coalesce(F.col("_mae_run"), F.lit(float(spec.default_mae))))
            .drop("_mae_run"))


def allocate(groups: DataFrame, runs: DataFrame | None = None, keys=(RUN, "date"),
             mae: float | None = None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Bounds, risk, stock, shortage and actions for district rows of :func:`group_rollup`.

    The risk thresholds are window aggregates over the districts of the same
    run and month, so no threshold table is joined back. With ``mae`` given,
    it applies to every row.
    """
    k = [c for c in keys if c in groups.columns]
    if mae is not None:
        g = groups.withColumn("_mae", F.lit(float(mae)))
    else:
        g = run_mae(groups, runs, k, spec)
    lo, hi = spec.risk_quantiles
    w = Window.partitionBy(*k)
    positive = F.when(F.col(P) > 0, F.col(P).cast("double"))
    g = g.withColumns({
        "q40": F.coalesce(F.percentile(positive, lo).over(w), F.lit(1.0)),
        "q75": F.coalesce(F.percentile(positive, hi).over(w), F.lit(1.0)),
    })
    return (g.withColumns(bounds_columns())
            .withColumn("risk_level", risk_column())
            .withColumn("current_stock_kits", stock_column(spec))
            .withColumns(shortage_columns())
            .drop("_mae", "q40", "q75"))


def allocate_from_scores(scored: DataFrame, runs: DataFrame | None = None, keys=(RUN, "date"),
                         mae: float | None = None, score_col: str = "raw_prediction",
                         spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Circle scores to the district allocation table, one row per run, month and district."""
    k = [c for c in keys if c in scored.columns]
    alloc = allocate(group_rollup(entity_predictions(scored, score_col), k, spec), runs, k, mae, spec)
    extra = [c for c in k if c not in ALLOCATION_COLUMNS]
    return alloc.select(*extra, *ALLOCATION_COLUMNS)


def run_changes(alloc: DataFrame, runs: DataFrame) -> DataFrame:
    """Each district row beside the nearest earlier run's for the same month, with the changes.

    Runs are ordered by when they were trained, ties by name; runs without a
    record have no place in that order and are left out. A district's first
    run for a month gives no row.
    """
    trained = runs.select(RUN, "trained_at").dropDuplicates([RUN])
    order = Window.partitionBy("date", "district").orderBy("trained_at", RUN)
    measures = ["predicted_kits", "shortage_kits"]
    rows = alloc.join(trained, RUN).select(
        "date", "district", RUN, F.lag(RUN).over(order).alias(f"previous_{RUN}"), *measures,
        *[F.lag(m).over(order).alias(f"previous_{m}") for m in measures])
    return rows.where(F.col(f"previous_{RUN}").isNotNull()).select(
        "date", "district", RUN, f"previous_{RUN}",
        *[c for m in measures for c in (F.col(m), F.col(f"previous_{m}"),
                                        (F.col(m) - F.col(f"previous_{m}")).alias(f"{m}_change"))])
