"""Late corrections to circle-months.

A correction names a circle-month and carries new values for some measures
(null means "not corrected"). For each circle-month the newest correction
wins: latest ``revised_at``, ties to the larger ``revision_id``. The winner is
one ``max`` over a struct ordered by (revised_at, revision_id), an aggregate
that combines map-side, so repeated messages never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefcast.functions.scalars import period_start
from reliefcast.operators.clean import demand_columns
from reliefcast.spec import DEFAULT_SPEC, PanelSpec

REVISED_MEASURES = ("max_rain", "mean_rain", "sum_rain", "inundation_pct", "Population_affected_Total")
REVISION_COLUMNS = ("revision_id", "revised_at", "source", *REVISED_MEASURES)
# Struct field order that makes max() pick the newest: revised_at, then revision_id.
WINNER_ORDER = ("revised_at", "revision_id", "source", *REVISED_MEASURES)


def dated_revisions(revisions: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Revisions with the first day of their month as ``date``; exact repeats once."""
    return (revisions.dropDuplicates()
            .withColumn(spec.date, period_start(F.col(spec.period))))


def latest_revisions(revisions: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The winning revision per circle-month, its columns as received."""
    return newest(dated_revisions(revisions, spec), [spec.entity, spec.date])


def newest(revisions: DataFrame, keys) -> DataFrame:
    """The winning row of each key among dated revisions."""
    winner = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("_w")
    return revisions.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in REVISION_COLUMNS])


def apply_revisions(panel: DataFrame, winners: DataFrame, spec: PanelSpec = DEFAULT_SPEC, within=()) -> DataFrame:
    """The panel with each winner's non-null values in place; targets recomputed.

    ``revision_id`` names the winner, null where a circle-month has none.
    Winners for circle-months not in the panel change nothing. ``within`` names
    columns that both have besides the circle and month, such as a model run.
    """
    keys = [*within, spec.entity, spec.date]
    w = winners.select(*keys, "revision_id", *[F.col(c).alias(f"_r_{c}") for c in REVISED_MEASURES])
    merged = panel.join(w, keys, "left")
    merged = merged.withColumns({c: F.coalesce(F.col(f"_r_{c}"), F.col(c)) for c in REVISED_MEASURES})
    return merged.withColumns(demand_columns(merged, spec)).drop(*[f"_r_{c}" for c in REVISED_MEASURES])


def unmatched_revisions(winners: DataFrame, panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Winning revisions whose circle-month is not in the panel."""
    return winners.join(panel.select(spec.entity, spec.date), [spec.entity, spec.date], "left_anti")


def revision_impact(panel: DataFrame, revisions: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The change in kits that the winning revision of each circle-month in the panel causes.

    Circle-months whose need doesn't change are included; the change is
    negative where the need fell.
    """
    keys = [spec.entity, spec.date]
    winners = latest_revisions(revisions, spec)
    before = panel.join(winners.select(*keys), keys, "left_semi").withColumn("kits_before", F.col(spec.target))
    after = apply_revisions(before, winners, spec).drop("revision_id")
    return after.join(winners.select(*keys, "revision_id", "revised_at", "source"), keys).select(
        *keys, "revision_id", "revised_at", "source", "kits_before", F.col(spec.target).alias("kits_after"),
        (F.col(spec.target) - F.col("kits_before")).alias("kits_change"))


def panel_as_known(panel: DataFrame, revisions: DataFrame, runs: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """For each model run, the months that had ended when it was trained, with the corrections received by then.

    One row per ``model_run``, circle and month. A correction that came later
    neither applies nor hides an older one. Months end at midnight UTC. There
    are few runs, so they travel to the panel and the corrections.
    """
    trained = F.broadcast(runs.select("model_run", F.col("trained_at").cast("timestamp").alias("trained_at")))
    month_end = F.unix_date(F.add_months(spec.date, 1)) * 86_400_000_000
    known = panel.join(trained, month_end <= F.unix_micros("trained_at")).drop("trained_at")
    received = dated_revisions(revisions, spec).join(trained, F.col("revised_at") <= F.col("trained_at"))
    winners = newest(received, ["model_run", spec.entity, spec.date])
    return apply_revisions(known, winners, spec, within=["model_run"])
