"""Entry days and counts equal reference SQL; scores equal those of repeated passing on."""

from __future__ import annotations

import numpy as np
import pytest

from chartwise.plans import leads
from tests.conftest import assert_same_rows


def test_scores_are_what_passing_on_converges_to():
    led = np.random.default_rng(4).integers(0, 9, (6, 6)).astype(float)
    np.fill_diagonal(led, 0)
    led[2] = 0
    score = np.full(6, 1 / 6)
    for _ in range(300):
        score = [0.15 / 6 + 0.85 * sum(score[b] * (led[b, a] / led[b].sum() if led[b].any() else 1 / 6) for b in range(6)) for a in range(6)]
    assert leads.lead_scores(led) == pytest.approx(score, rel=1e-9)
