"""Tests for the delete guard over a series of snapshots."""

import random
from fractions import Fraction

from bronzegate.operators.guards import DeleteGuard
from bronzegate.operators.snapshots import SnapshotSeries
from tests.helpers import frame


def test_each_run_is_compared_with_last_accepted_run(spark):
    rng = random.Random(3)
    # Covers an empty first run, consecutive truncated runs, a later empty run, and a run with disjoint keys.
    sizes = [0, 38, 39, 10, 12, 38, 40, 0, 39, 38, 37]
    snapshots = {
        run_id: set(rng.sample(range(40), size)) for run_id, size in enumerate(sizes)
    }
    snapshots |= {11: set(range(100, 140)), 12: set(range(45))}
    rows = [
        (run_id, key)
        for run_id, keys in snapshots.items()
        for key in [*keys, *keys, None]
    ]
    series = SnapshotSeries(frame(spark, rows, "run_id bigint, id int"), ["id"])

    expected, baseline_run_id = [], None
    for run_id, keys in snapshots.items():
        baseline_keys = snapshots.get(baseline_run_id, set())
        accepted = bool(keys) and 5 * len(baseline_keys - keys) <= len(baseline_keys)
        expected.append(
            (
                run_id,
                baseline_run_id,
                len(keys),
                len(baseline_keys - keys),
                len(keys - baseline_keys),
                accepted,
            )
        )
        baseline_run_id = run_id if accepted else baseline_run_id
    assert [run[0] for run in expected if not run[-1]] == [0, 3, 4, 7, 11]
    assert list(DeleteGuard(Fraction(1, 5)).assess(series, list(snapshots))) == expected


def test_empty_runs_are_rejected(spark):
    series = SnapshotSeries(frame(spark, [], "run_id bigint, id int"), ["id"])
    assert list(DeleteGuard().assess(series, [1])) == [(1, None, 0, 0, 0, False)]
