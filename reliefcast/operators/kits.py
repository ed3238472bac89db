"""Relief kits on hand: what districts received and used, and how spare kits can cover shortages elsewhere."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefcast.functions.scalars import canonical_group
from reliefcast.spec import DEFAULT_SPEC, PanelSpec

EARTH_RADIUS_KM = 6371.0


def delivered_by_month(deliveries: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Kits delivered per district and month; copies of a note count once, returned kits are negative."""
    notes = deliveries.dropDuplicates(["delivery_id"])
    return notes.groupBy(canonical_group(F.col("district")).alias(spec.group),
                         F.trunc("delivered_on", "month").alias(spec.date)).agg(
        F.coalesce(F.sum("kits"), F.lit(0)).cast("long").alias("delivered_kits"))


def kit_stock_ledger(deliveries: DataFrame, panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each district's monthly balance of kits, without gaps up to the panel's latest month.

    Stock starts at 0 and never falls below it: what a month needs beyond the
    stock stays unmet and isn't carried forward, and neither are returns of more
    kits than there are.
    """
    delivered = delivered_by_month(deliveries, spec)
    needed = panel.groupBy(spec.group, spec.date).agg(F.sum(spec.target).cast("long").alias("needed_kits"))
    span = needed.agg(F.min(spec.date).alias("_a"), F.max(spec.date).alias("_z")).crossJoin(
        delivered.agg(F.min(spec.date).alias("_b")))
    first = F.least("_a", "_b")
    months = span.where(F.col("_z") >= first).select(F.explode(F.sequence(first, F.col("_z"), F.expr("interval 1 month"))).alias(spec.date))
    districts = delivered.select(spec.group).union(needed.select(spec.group)).distinct()
    key = [spec.group, spec.date]
    rows = districts.crossJoin(F.broadcast(months)).join(delivered, key, "left").join(needed, key, "left").fillna(
        0, ["delivered_kits", "needed_kits"])
    in_order = Window.partitionBy(spec.group).orderBy(spec.date)
    # A balance that stops at 0 is the running sum above its lowest point so far.
    rows = rows.withColumn("_sum", F.sum(F.col("delivered_kits") - F.col("needed_kits")).over(in_order))
    rows = rows.withColumn("closing_kits", F.col("_sum") - F.least(F.lit(0), F.min("_sum").over(in_order)))
    rows = rows.withColumn("opening_kits", F.lag("closing_kits", 1, 0).over(in_order))
    handed_out = F.greatest(F.col("opening_kits") + F.col("delivered_kits"), F.lit(0)) - F.col("closing_kits")
    return rows.select(*key, "opening_kits", "delivered_kits", "needed_kits", handed_out.alias("handed_out_kits"),
                       (F.col("needed_kits") - handed_out).alias("unmet_kits"), "closing_kits")


def distances_km(latitude, longitude, to_latitude, to_longitude) -> np.ndarray:
    """Great-circle distances from each of the first places (rows) to each of the second (columns)."""
    a, b = np.radians(latitude)[:, None], np.radians(to_latitude)[None, :]
    turn = np.radians(longitude)[:, None] - np.radians(to_longitude)[None, :]
    h = np.sin((a - b) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(turn / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def cheapest_moves(spare, short, cost: np.ndarray) -> np.ndarray:
    """Whole kits from each sender (row) to each receiver (column): as many as possible, at the least total cost.

    Kits are moved along the cheapest way that is left, which may take back
    earlier moves; so the plan is the cheapest for its size at every step.
    """
    spare, short = np.array(spare, np.int64), np.array(short, np.int64)
    moved = np.zeros(cost.shape, np.int64)
    while spare.any() and short.any():
        sender, receiver = np.where(spare > 0, 0.0, np.inf), np.full(len(short), np.inf)
        before_sender, before_receiver = np.full(len(spare), -1), np.full(len(short), -1)
        while True:
            there = sender[:, None] + cost
            nearer = there.min(axis=0) < receiver - 1e-7
            receiver[nearer], before_receiver[nearer] = there.min(axis=0)[nearer], there.argmin(axis=0)[nearer]
            back = np.where(moved > 0, receiver[None, :] - cost, np.inf)
            closer = back.min(axis=1) < sender - 1e-7
            if not closer.any():
                break
            sender[closer], before_sender[closer] = back.min(axis=1)[closer], back.argmin(axis=1)[closer]
        last = int(np.where(short > 0, receiver, np.inf).argmin())
        give, take, j = [], [], last
        while True:
            i = int(before_receiver[j])
            give.append((i, j))
            if before_sender[i] < 0:
                break
            j = int(before_sender[i])
            take.append((i, j))
        kits = min([spare[i], short[last], *[moved[t] for t in take]])
        for t in give:
            moved[t] += kits
        for t in take:
            moved[t] -= kits
        spare[i] -= kits
        short[last] -= kits
    return moved


def plan_kit_transfers(alloc: DataFrame, ledger: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Moves of spare kits to districts that will run short, per model run and month, over the least total distance.

    A district's stock is its closing balance of the month before, 0 without
    one. A task plans one run and month, which has a row per district.
    """
    stock = ledger.select(spec.group, F.add_months(spec.date, 1).alias(spec.date), F.col("closing_kits").alias("_stock"))
    over = F.coalesce("_stock", F.lit(0)) - F.col("predicted_kits")
    rows = alloc.where("predicted_kits is not null").join(stock, [spec.group, spec.date], "left").select(
        "model_run", spec.date, spec.group, "latitude", "longitude", over.cast("long").alias("over"))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(spec.group)
        a, b = rows[rows["over"] > 0], rows[rows["over"] < 0]
        far = distances_km(*(x[c].to_numpy() for x in (a, b) for c in ("latitude", "longitude")))
        kits = cheapest_moves(a["over"], -b["over"], far)
        i, j = np.nonzero(kits)
        return pd.DataFrame({"model_run": a["model_run"].to_numpy()[i], "date": a[spec.date].to_numpy()[i],
                             "from_district": a[spec.group].to_numpy()[i], "to_district": b[spec.group].to_numpy()[j],
                             "distance_km": far[i, j], "kits": kits[i, j]})

    return rows.groupBy("model_run", spec.date).applyInPandas(
        plan, "model_run string, date date, from_district string, to_district string, distance_km double, kits long")
