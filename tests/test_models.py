"""Model jobs: held-out quality of the propensity scores, determinism, and
the shape of recommendations and segments."""

from __future__ import annotations

import datetime as dt

import pytest

from cartstar import jobs

CUTOFF = dt.datetime(2020, 7, 1)


@pytest.fixture(scope="module")
def mid_dir(data_dir):
    return f"{data_dir}/sf0.01"


def auc(pairs):
    """Area under the ROC curve by the rank-sum formula, ties counted half."""
    ordered = sorted(pairs)
    positives = sum(1 for _, y in ordered if y)
    negatives = len(ordered) - positives
    rank_sum, i = 0.0, 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and ordered[j][0] == ordered[i][0]:
            j += 1
        mean_rank = (i + 1 + j) / 2
        rank_sum += mean_rank * sum(1 for k in range(i, j) if ordered[k][1])
        i = j
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_propensity_beats_chance_on_held_out_sessions(spark, mid_dir):
    scores = {(r.ip, r.session_start): r.probability for r in jobs.purchase_propensity(spark, mid_dir).collect()}
    labels = {(r.ip, r.session_start): r.purchased for r in jobs.sessions(spark, mid_dir).collect()}
    assert set(scores) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in scores.values())
    held_out = [(scores[k], labels[k]) for k in labels if k[1] >= CUTOFF]
    assert auc(held_out) >= 0.6


def test_propensity_is_deterministic(spark, small_dir):
    first = sorted(jobs.purchase_propensity(spark, small_dir).collect())
    second = sorted(jobs.purchase_propensity(spark, small_dir).collect())
    assert first == second


def test_recommendations_shape(spark, small_dir):
    rows = jobs.product_recommendations(spark, small_dir).collect()
    per_ip = {}
    for r in rows:
        per_ip.setdefault(r.ip, []).append(r.rank)
    assert per_ip and all(sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
                          for ranks in per_ip.values())


def test_segments_cover_each_buyer_once(spark, small_dir):
    rows = jobs.alloy_preference_segments(spark, small_dir).collect()
    ips = [r.ip for r in rows]
    assert len(ips) == len(set(ips)) and ips
    for r in rows:
        shares = [r[c] for c in r.__fields__ if c.startswith("metal_")]
        assert sum(shares) == pytest.approx(1.0)
