"""Cleaning the raw circle panel.

The raw panel arrives with text in numeric columns, spelling variants of the
group, three spellings of the period, exact copies and conflicting repeats.
Cleaning is a narrow per-row step. One aggregation over the circle-months that
occur more than once then collapses copies (combined on the map side, so a huge
group of copies never lands whole in one task) and one window, keyed by entity,
marks conflicting repeats. The same entity-keyed exchange then serves the lag
and rolling features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefcast.functions.scalars import (
    column, canonical_group, coerce_to_number, kits_for, period_key, period_start, safe_ratio,
)
from reliefcast.sources.tables import ensure_checkpoint_dir, require_columns
from reliefcast.spec import DEFAULT_SPEC, PanelSpec

COPIES = "_copies"
VARIANTS = "_variants"
#: Up to so many repeated circle-months are sent to every task, as hashes of 8 bytes, so that the panel stays in place.
SENT_KEYS = 2_000_000


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def measure_columns(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    """Raw columns that are coerced to numbers: all but the text columns."""
    return [c for c in df.columns if c not in spec.text_columns and c != spec.date]


def normalize_keys(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Canonical group and entity keys beside the group as given, one row per raw row."""
    return raw.select(
        F.col(spec.entity).cast("string").alias(spec.entity),
        F.col(spec.group).alias(f"{spec.group}_raw"),
        canonical_group(F.col(spec.group)).alias(spec.group),
    )


def coerce_numeric(raw: DataFrame, columns=None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Measure columns as doubles, unreadable or missing values as 0.

    Keeps the entity and period as given; ``columns`` picks which measures
    to show (all by default).
    """
    cols = list(columns) if columns else measure_columns(raw, spec)
    return raw.select(
        F.col(spec.entity), F.col(spec.period),
        *[coerce_to_number(F.col(c), _is_text(raw, c)).alias(c) for c in cols],
    )


def parse_period(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each distinct period text with the first day of its month."""
    return (raw.select(spec.period).distinct()
            .select(F.col(spec.period), period_start(F.col(spec.period)).alias(spec.date)))


def population_density(c_pop: Column, c_area: Column) -> Column:
    """Population per unit area, 0 where the area is not positive."""
    return safe_ratio(c_pop, c_area)


def demand_columns(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Affected population clipped at 0 and the kits it needs."""
    affected = F.greatest(F.col(spec.target_source), F.lit(0.0))
    return {spec.affected: affected, spec.target: kits_for(affected, spec.people_per_kit)}


def clean_rows(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean every raw row on its own; repeats are not yet collapsed.

    The group is canonicalised, the period parsed to ``date`` and rewritten as
    ``YYYY_MM``, every measure coerced to a double. Density, affected
    population and kits follow. Raw column order is kept, with ``date`` after
    the period and the derived columns at the end.
    """
    require_columns(raw, [spec.entity, spec.group, spec.period, spec.area,
                          spec.population, spec.target_source], "raw panel")
    out = []
    for c in raw.columns:
        if c == spec.entity:
            out.append(column(c).cast("string").alias(c))
        elif c == spec.group:
            out.append(canonical_group(column(c)).alias(c))
        elif c == spec.period:
            out.append(period_key(period_start(column(c))).alias(c))
            out.append(period_start(column(c)).alias(spec.date))
        elif c in spec.text_columns:
            out.append(column(c).cast("string").alias(c))
        elif c == spec.date:
            continue
        else:
            out.append(coerce_to_number(column(c), _is_text(raw, c)).alias(c))
    cleaned = raw.select(*out)
    return cleaned.withColumns({
        "population_density": population_density(F.col(spec.population), F.col(spec.area)),
        **demand_columns(cleaned, spec),
    })


def distinct_rows(cleaned: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Collapse identical cleaned rows, counting copies and variants per entity-month.

    ``_copies`` counts the raw rows behind each distinct row; ``_variants``
    counts the distinct rows of its entity-month. A first pass over hashes of
    the entity-months finds those that may repeat; all other rows are distinct
    as they are and aren't grouped. The variant count is a peer-row window keyed
    by entity and ordered by date, so the lag features that follow reuse its
    exchange and sort. Two entity-months with the same hash only
    take the longer way.
    """
    ensure_checkpoint_dir(cleaned.sparkSession)
    hashed = F.xxhash64(column(spec.entity), column(spec.date))
    repeated = (cleaned.select(hashed.alias("_hash")).groupBy("_hash").count()
                .where("count > 1").select("_hash").checkpoint())
    if repeated.count() <= SENT_KEYS:
        repeated = F.broadcast(repeated)
    # Grouping turns -0.0 into 0.0; adding 0.0 does the same for rows that aren't grouped.
    doubles = {name for name, kind in cleaned.dtypes if kind == "double"}
    single = cleaned.join(repeated, hashed == repeated["_hash"], "left_anti").select(
        *[(column(c) + F.lit(0.0)).alias(c) if c in doubles else column(c) for c in cleaned.columns],
        F.lit(1).cast("long").alias(COPIES))
    peers = (Window.partitionBy(spec.entity).orderBy(spec.date)
             .rangeBetween(Window.currentRow, Window.currentRow))
    several = (cleaned.join(repeated, hashed == repeated["_hash"], "left_semi")
               .groupBy(*[column(c) for c in cleaned.columns]).agg(F.count(F.lit(1)).alias(COPIES)))
    return single.unionByName(several).withColumn(VARIANTS, F.count(F.lit(1)).over(peers))


def clean_panel_from(distinct: DataFrame) -> DataFrame:
    """Keep entity-months whose raw rows all cleaned alike."""
    return distinct.where(F.col(VARIANTS) == 1).drop(COPIES, VARIANTS)


def clean_panel(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One typed row per entity-month; copies collapsed, conflicts left out."""
    return clean_panel_from(distinct_rows(clean_rows(raw, spec), spec))


def conflicting_keys(distinct: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Entity-months with two or more different cleaned rows."""
    return (distinct.where(F.col(VARIANTS) > 1)
            .select(spec.entity, spec.date).distinct())


def quarantined_rows(raw: DataFrame, keys: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The raw rows of conflicting entity-months, as given, with their ``date``.

    A semi join: adaptive execution broadcasts the key set when it is small.
    """
    dated = raw.withColumn(spec.date, period_start(F.col(spec.period)))
    return dated.join(keys, [spec.entity, spec.date], "left_semi")


def validate_raw_panel(distinct: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Entity-months with two or more raw rows: copies collapsed or quarantined.

    ``distinct`` is the output of :func:`distinct_rows`. Only repeated keys are
    shuffled a second time.
    """
    peers = (Window.partitionBy(spec.entity).orderBy(spec.date)
             .rangeBetween(Window.currentRow, Window.currentRow))
    repeated = (distinct.withColumn("_raw_rows", F.sum(COPIES).over(peers))
                .where(F.col("_raw_rows") >= 2))
    return (repeated.groupBy(spec.entity, spec.date)
            .agg(F.sum(COPIES).cast("long").alias("raw_rows"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .withColumn("status", F.when(F.col("distinct_rows") == 1, F.lit("collapsed"))
                        .otherwise(F.lit("quarantined"))))


def entity_month_gaps(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Months missing inside each entity's reporting span.

    One row per missing month between an entity's first and last month with
    any raw row, with the number of months back to the nearest month that has
    one. The output is generated from consecutive present months, so its size
    is that of the answer.
    """
    months = (raw.select(F.col(spec.entity).cast("string").alias(spec.entity),
                         period_start(F.col(spec.period)).alias(spec.date))
              .distinct())
    w = Window.partitionBy(spec.entity).orderBy(spec.date)
    prev = months.withColumn("_prev", F.lag(spec.date).over(w))
    gaps = prev.where(F.months_between(F.col(spec.date), F.col("_prev")) > 1)
    missing = gaps.select(
        spec.entity, "_prev",
        F.explode(F.sequence(F.add_months(F.col("_prev"), 1), F.add_months(F.col(spec.date), -1),
                             F.expr("INTERVAL 1 MONTH"))).alias(spec.date),
    )
    return missing.select(
        spec.entity, spec.date,
        F.months_between(F.col(spec.date), F.col("_prev")).cast("int").alias("months_since_previous"),
    )
