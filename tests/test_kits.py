"""Moves of kits against every possible plan, and bounds against a plain recalculation."""

import itertools
import os
import random

import numpy as np
import pytest

from reliefcast.operators.kits import cheapest_moves, distances_km
from reliefcast.plans import queries


def all_plans(spare, short):
    """Every matrix of moves that sends as many kits as possible."""
    total = min(sum(spare), sum(short))
    cells = [range(min(a, b) + 1) for a in spare for b in short]
    for flat in itertools.product(*cells):
        plan = np.array(flat).reshape(len(spare), len(short))
        if plan.sum() == total and (plan.sum(1) <= spare).all() and (plan.sum(0) <= short).all():
            yield plan


def test_moves_cost_no_more_than_any_other_plan():
    rng = random.Random(2)
    for _ in range(150):
        m, n = rng.choice([(1, 3), (2, 2), (3, 2), (2, 3)])
        spare, short = ([rng.randint(0, 3) for _ in range(k)] for k in (m, n))
        cost = np.array([[rng.choice([0, 1, 2, 5, 9]) for _ in range(n)] for _ in range(m)], float)
        moved = cheapest_moves(spare, short, cost)
        assert (moved >= 0).all() and (moved.sum(1) <= spare).all() and (moved.sum(0) <= short).all()
        assert moved.sum() == min(sum(spare), sum(short))
        assert (moved * cost).sum() == min((p * cost).sum() for p in all_plans(spare, short))


def test_distances():
    far = distances_km(np.array([0.0, 10.0]), np.array([0.0, 20.0]), np.array([0.0, 10.0]), np.array([90.0, 20.0]))
    assert far[0, 0] == pytest.approx(6371 * np.pi / 2) and far[1, 1] == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_transfers_respect_stock_and_shortage(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    stock = {(r.district, r.date.year * 12 + r.date.month): r.closing_kits for r in queries.kit_stock_ledger(spark, d).collect()}
    over = {}
    for r in queries.allocate_from_scores(spark, d).collect():
        over.setdefault((r.model_run, r.date), {})[r.district] = stock.get(
            (r.district, r.date.year * 12 + r.date.month - 1), 0) - r.predicted_kits
    moves = {}
    for r in queries.plan_kit_transfers(spark, d).collect():
        assert r.kits > 0 and r.distance_km >= 0
        moves.setdefault((r.model_run, r.date), []).append(r)
    assert moves
    for month, left in over.items():
        spare, short = sum(v for v in left.values() if v > 0), -sum(v for v in left.values() if v < 0)
        rows = moves.get(month, [])
        assert sum(r.kits for r in rows) == min(spare, short)
        for name in left:
            assert sum(r.kits for r in rows if r.from_district == name) <= max(left[name], 0)
            assert sum(r.kits for r in rows if r.to_district == name) <= max(-left[name], 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bounds_follow_earlier_errors_only(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    past = queries.allocation_hindsight(spark, d).collect()
    rows = queries.calibrated_bounds(spark, d).collect()
    assert len(rows) == queries.allocate_from_scores(spark, d).count()
    actual = {(r.model_run, r.date, r.district): r.actual_kits for r in past}
    shares = {}
    for r in rows:
        errors = sorted(abs(h.actual_kits - h.predicted_kits) for h in past if h.model_run == r.model_run and h.date < r.date)
        k = -(-9 * (len(errors) + 1) // 10)
        bounds = (None, None)
        if k <= len(errors):
            bounds = max(r.predicted_kits - errors[k - 1], 0), r.predicted_kits + errors[k - 1]
        need = actual.get((r.model_run, r.date, r.district))
        within = None if bounds[0] is None or need is None else bounds[0] <= need <= bounds[1]
        assert (r.calibration_rows, r.lower_bound_kits, r.upper_bound_kits, r.actual_kits, r.within_bounds) == (
            len(errors), *bounds, need, within)
        shares.setdefault((r.model_run, r.date), []).append((within, r.coverage))
    for pairs in shares.values():
        known = [w for w, _ in pairs if w is not None]
        assert all(c == (pytest.approx(sum(known) / len(known)) if known else None) for _, c in pairs)
