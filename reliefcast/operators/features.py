"""Calendar, lag, rolling and coordinate features of the clean panel.

All lag and rolling features of one table come from one ``select`` over one
window keyed by entity and ordered by date, so Spark plans one exchange, one
sort and one window operator for all of them. Lags and frames count rows, not
months: after a gap, lag 1 is older than a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefcast.spec import DEFAULT_SPEC, PanelSpec


def entity_window(spec: PanelSpec = DEFAULT_SPEC) -> Window:
    return Window.partitionBy(spec.entity).orderBy(spec.date)


def min_year(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One-row table with the smallest year of the panel."""
    return df.agg(F.min(F.year(spec.date)).alias("_min_year"))


def calendar_columns(spec: PanelSpec = DEFAULT_SPEC, min_year_col: str = "_min_year") -> dict:
    """Calendar columns; ``min_year_col`` names the column holding the base year."""
    year = F.year(spec.date)
    month = F.month(spec.date)
    return {
        "year": year.cast("int"),
        "month": month.cast("int"),
        "time_index": (F.lit(12) * (year - F.col(min_year_col)) + month).cast("int"),
        "is_monsoon": F.when(month.isin(*spec.season_months), 1).otherwise(0).cast("int"),
    }


def with_calendar(df: DataFrame, base_year: DataFrame | None = None,
                  spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``year``, ``month``, ``time_index`` and ``is_monsoon``.

    ``time_index`` counts months from January of the smallest year of
    ``base_year`` (by default of ``df`` itself); that one-row scalar is
    attached with a broadcast cross join.
    """
    y0 = F.broadcast(base_year if base_year is not None else min_year(df, spec))
    return df.crossJoin(y0).withColumns(calendar_columns(spec)).drop("_min_year")


def lag_columns(spec: PanelSpec = DEFAULT_SPEC) -> dict[str, Column]:
    w = entity_window(spec)
    out = {}
    for src, prefix in spec.window_sources:
        for k in spec.lags:
            out[f"{prefix}_lag_{k}"] = F.coalesce(
                F.lag(F.col(src).cast("double"), k).over(w), F.lit(0.0))
    return out


def rolling_columns(spec: PanelSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Means over the current row and up to n - 1 rows before it."""
    w = entity_window(spec)
    out = {}
    for src, prefix in spec.window_sources:
        for n in spec.windows:
            out[f"{prefix}_rolling_{n}"] = F.coalesce(
                F.avg(F.col(src).cast("double")).over(w.rowsBetween(1 - n, 0)), F.lit(0.0))
    return out


def prior_rolling_columns(spec: PanelSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Leak-free means over up to n rows before the current one; 0 for the first row."""
    w = entity_window(spec)
    out = {}
    for src, prefix in spec.window_sources:
        for n in spec.windows:
            out[f"{prefix}_prior_{n}"] = F.coalesce(
                F.avg(F.col(src).cast("double")).over(w.rowsBetween(-n, -1)), F.lit(0.0))
    return out


def window_feature_names(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    lags = [f"{p}_lag_{k}" for _, p in spec.window_sources for k in spec.lags]
    rolls = [f"{p}_rolling_{n}" for _, p in spec.window_sources for n in spec.windows]
    return lags + rolls


def with_window_features(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                         include_prior: bool = False) -> DataFrame:
    """Add all lag and rolling features in one window pass."""
    cols = {**lag_columns(spec), **rolling_columns(spec)}
    if include_prior:
        cols.update(prior_rolling_columns(spec))
    return df.withColumns(cols)


def centroid_lookup(centroids: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Group coordinates, broadcast when the table is small."""
    return centroids.select(spec.group, "latitude", "longitude")


def with_centroids(df: DataFrame, centroids: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Attach ``latitude`` and ``longitude`` by exact group text, defaulting when absent.

    A left join: the panel is never shuffled on the (possibly skewed) group key
    while the centroid table is small enough to broadcast.
    """
    c = centroid_lookup(centroids, spec).withColumnsRenamed(
        {"latitude": "_lat", "longitude": "_lon"})
    return (df.drop("latitude", "longitude").join(c, spec.group, "left")
            .withColumns({
                "latitude": F.coalesce(F.col("_lat"), F.lit(spec.default_latitude)),
                "longitude": F.coalesce(F.col("_lon"), F.lit(spec.default_longitude)),
            }).drop("_lat", "_lon"))


def attach_centroids(panel: DataFrame, centroids: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per distinct group of the panel with its coordinates."""
    groups = panel.select(spec.group).distinct()
    return with_centroids(groups, centroids, spec).select(spec.group, "latitude", "longitude")


def training_features(panel: DataFrame, centroids: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                      base_year: DataFrame | None = None) -> DataFrame:
    """The clean panel with calendar, lag, rolling and coordinate columns.

    The result has the panel's columns followed by ``year``, ``month``,
    ``time_index``, ``is_monsoon``, the lag and rolling features, then
    ``latitude`` and ``longitude``.
    """
    featured = with_window_features(with_calendar(panel, base_year, spec), spec)
    return with_centroids(featured, centroids, spec).select(
        *panel.columns, "year", "month", "time_index", "is_monsoon",
        *window_feature_names(spec), "latitude", "longitude")
