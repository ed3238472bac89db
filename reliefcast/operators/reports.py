"""Views over the allocation, the training table and model outputs.

These are what an operations team reads: filters, map points, headline
figures, ranked tables and profiles. Ranked outputs carry an explicit
``rank`` so they compare as sets; ties break by name in code-point order.
Top-k lists use ``row_number`` under a limit, which Spark plans as a
per-task group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefcast.functions.quantiles import rank_selected_quantiles
from reliefcast.spec import DEFAULT_SPEC, SCENARIO_NOT_RECORDED, PanelSpec

RUN = "model_run"
DESCRIBED_MEASURES = ("mean_rain", "inundation_pct", "Population_affected_Total", "kits_required")


def filter_forecast(alloc: DataFrame, districts, risks, date: str, run: str | None = None) -> DataFrame:
    """Allocation rows of one month whose district and risk are in the given lists.

    Matching is exact. An empty list selects nothing; None as ``districts``
    selects them all.
    """
    risks = list(risks)
    if not risks or (districts is not None and not list(districts)):
        return alloc.limit(0)
    cond = F.col("risk_level").isin(risks) & (F.col("date") == F.to_date(F.lit(date)))
    if districts is not None:
        cond = cond & F.col("district").isin(list(districts))
    if run is not None:
        cond = cond & (F.col(RUN) == run)
    return alloc.where(cond)


def map_points(rows: DataFrame) -> DataFrame:
    """District coordinates as ``lat``/``lon`` with a bubble size of at least 1."""
    return rows.select(
        "district", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        "predicted_kits", F.greatest(F.col("predicted_kits"), F.lit(1).cast("long")).alias("bubble_size"))


def forecast_kpis(rows: DataFrame, runs: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Total predicted kits, total shortage and High-risk count, with the run's MAE and MAPE."""
    kpis = rows.agg(
        F.coalesce(F.sum("predicted_kits"), F.lit(0)).cast("long").alias("predicted_kits"),
        F.coalesce(F.sum("shortage_kits"), F.lit(0)).cast("long").alias("shortage_kits"),
        F.count_if(F.col("risk_level") == "High").cast("long").alias("high_risk_districts"),
    )
    if runs is None or run is None:
        return kpis.withColumns({"MAE_kits": F.lit(None).cast("double"),
                                 "MAPE_positive_months_percent": F.lit(None).cast("double")})
    stored = runs.where(F.col(RUN) == run).agg(
        F.first("MAE_kits").alias("MAE_kits"),
        F.first("MAPE_positive_months_percent").alias("MAPE_positive_months_percent"))
    return kpis.crossJoin(F.broadcast(stored))


def group_history(table: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per group and month: mean rain, mean inundation and total kits."""
    return table.groupBy(spec.group, spec.date).agg(
        F.avg("mean_rain").alias("mean_rain"),
        F.avg("inundation_pct").alias("inundation_pct"),
        F.sum(spec.target).cast("long").alias(spec.target))


def forecast_domains(alloc: DataFrame) -> DataFrame:
    """Sorted choice lists of districts, months and scenario labels, with positions."""
    districts = alloc.select(F.lit("district").alias("kind"), F.col("district").alias("value"))
    dates = alloc.select(F.lit("date").alias("kind"), F.date_format("date", "yyyy-MM-dd").alias("value"))
    if "forecast_scenario" in alloc.columns:
        scen = alloc.select(F.lit("scenario").alias("kind"), F.col("forecast_scenario").alias("value"))
        scen = scen.where(F.col("value").isNotNull())
        fallback = (scen.limit(1).agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") == 0)
                    .select(F.lit("scenario").alias("kind"), F.lit(SCENARIO_NOT_RECORDED).alias("value")))
        scen = scen.unionByName(fallback)
    else:
        scen = alloc.sparkSession.createDataFrame([("scenario", SCENARIO_NOT_RECORDED)], "kind string, value string")
    values = districts.unionByName(dates).unionByName(scen).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("kind").orderBy("value")
    return values.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def top_k(df: DataFrame, partition_cols, order_cols, k: int | None, rank: str = "rank") -> DataFrame:
    """Rank rows within each partition and keep the first ``k`` (all when ``k`` is None)."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols) if partition_cols \
        else Window.orderBy(*order_cols)
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank) <= k) if k is not None else ranked


def top_need(alloc: DataFrame, k: int = 10, keys=(RUN, "date")) -> DataFrame:
    """The ``k`` districts with the most predicted kits per run and month."""
    ranked = top_k(alloc, list(keys), [F.col("predicted_kits").desc(), F.col("district")], k)
    return ranked.select(*keys, "rank", "district", "predicted_kits", "shortage_kits")


FORECAST_TABLE_COLUMNS = ["date", "district", "mean_rain", "sum_rain", "inundation_pct", "predicted_kits",
                          "lower_bound_kits", "upper_bound_kits", "current_stock_kits", "shortage_kits",
                          "risk_level", "recommended_action"]


def forecast_table(alloc: DataFrame, keys=(RUN, "date")) -> DataFrame:
    """Twelve columns ranked by predicted kits, then shortage, then district."""
    ranked = top_k(alloc, list(keys), [F.col("predicted_kits").desc(), F.col("shortage_kits").desc(),
                                       F.col("district")], None)
    extra = [c for c in keys if c != "date"]
    return ranked.select(*extra, "rank", *FORECAST_TABLE_COLUMNS)


def priority_list(alloc: DataFrame, keys=(RUN, "date")) -> DataFrame:
    """High and Medium districts ranked by shortage, then predicted need."""
    act = alloc.where(F.col("risk_level").isin("High", "Medium"))
    ranked = top_k(act, list(keys), [F.col("shortage_kits").desc(), F.col("predicted_kits").desc(),
                                     F.col("district")], None)
    return ranked.select(*keys, "rank", "district", "risk_level", "shortage_kits", "predicted_kits")


def top_historical_demand(table: DataFrame, k: int = 15, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The ``k`` groups with the most kits needed over the whole history."""
    totals = table.groupBy(spec.group).agg(F.sum(spec.target).cast("long").alias(spec.target))
    order = [F.col(spec.target).desc(), F.col(spec.group)]
    # a distributed top-k (each task keeps k rows) before numbering the k survivors
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", spec.group, spec.target)


def top_drivers(importances: DataFrame, k: int = 15) -> DataFrame:
    """Each run's ``k`` largest importances, with the encoder prefixes removed from names."""
    dedup = importances.dropDuplicates([RUN, "feature"])
    ranked = top_k(dedup, [RUN], [F.col("importance").desc(), F.col("feature")], k)
    clean_name = F.replace(F.replace(F.col("feature"), F.lit("num__"), F.lit("")), F.lit("cat__"), F.lit(""))
    return ranked.select(RUN, "rank", clean_name.alias("feature"), "importance")


def flood_episodes(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each longest run of consecutive months in which a circle is flooded, with its peak and the kits it needed.

    A month without a row ends an episode like a dry one. Of equal peaks the
    earliest month counts.
    """
    month = 12 * F.year(spec.date) + F.month(spec.date)
    in_order = Window.partitionBy(spec.entity).orderBy(spec.date)
    # Within consecutive months, the month and the row number grow alike.
    flooded = panel.where("inundation_pct > 0").withColumn("_episode", month - F.row_number().over(in_order))
    return flooded.groupBy(spec.entity, "_episode").agg(
        F.min(spec.date).alias("start_date"), F.max(spec.date).alias("end_date"), F.count("*").cast("int").alias("months"),
        F.max("inundation_pct").alias("peak_inundation_pct"),
        F.max(F.struct("inundation_pct", (-F.unix_date(spec.date)).alias("early"))).alias("_peak"),
        F.sum(spec.target).cast("long").alias(spec.target),
    ).select(spec.entity, "start_date", "end_date", "months", "peak_inundation_pct",
             F.date_from_unix_date(-F.col("_peak.early")).alias("peak_date"), spec.target)


def panel_profile(table: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Row and column counts, distinct groups, first and last date of a table."""
    return table.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.lit(len(table.columns)).cast("long").alias("columns"),
        F.count_distinct(spec.group).cast("long").alias("districts"),
        F.min(spec.date).alias("first_date"), F.max(spec.date).alias("last_date"))


def describe_measures(table: DataFrame, measures=DESCRIBED_MEASURES, approx: bool = False,
                      accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per measure.

    Exact quartiles interpolate linearly and are selected by rank without
    gathering a column in one task; ``approx`` uses mergeable sketches.
    """
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in measures)
    long = table.select(F.expr(f"stack({len(measures)}, {stack}) AS (measure, value)"))
    moments = long.groupBy("measure").agg(
        F.count("value").cast("long").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    levels = [0.25, 0.5, 0.75]
    if approx:
        qs = long.groupBy("measure").agg(
            F.percentile_approx("value", levels, accuracy).alias("_qs"))
        qs = qs.select("measure", *[F.col("_qs")[i].cast("double").alias(n)
                                    for i, n in enumerate(["p25", "p50", "p75"])])
    else:
        picked = rank_selected_quantiles(long, ["measure"], ["value"], levels)
        qs = (picked.groupBy("measure").pivot("level", levels).agg(F.first("value"))
              .withColumnsRenamed({"0.25": "p25", "0.5": "p50", "0.75": "p75"}))
    return (moments.join(qs, "measure", "left")
            .select("measure", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


__all__ = [
    "filter_forecast", "map_points", "forecast_kpis", "group_history", "forecast_domains", "top_need",
    "forecast_table", "priority_list", "top_historical_demand", "top_drivers", "panel_profile",
    "describe_measures",
]
