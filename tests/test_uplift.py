"""The two-model uplift estimate recovers a known effect on held-out units.

The units are made up for the test: logins grow with pre-period logins in both arms, and
treatment adds four logins on mobile devices only. The models are fitted on about 70% of
the units (by a hash of the account) and evaluated on the rest.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from experiment_analytics.operators.uplift import fit_uplift, score_uplift

SCHEMA = ("experiment_group string, user_id bigint, role string, logins bigint, pre_logins bigint, "
          "activated_at timestamp_ntz, treatment_start timestamp_ntz, language string, device string, "
          "location string")


def _units(n: int = 4000, seed: int = 11):
    rng = random.Random(seed)
    start = dt.datetime(2014, 6, 5)
    rows = []
    for uid in range(n):
        treated = uid % 2 == 1
        device = rng.choice(["mobile", "desktop", "tablet", None])
        pre = rng.randrange(0, 20)
        effect = 1.0 if (treated and device == "mobile") else 0.0
        logins = max(0, round(2 + 0.5 * pre + effect * 4 + rng.gauss(0, 0.3)))
        activated = None if uid % 17 == 0 else start - dt.timedelta(days=rng.randrange(1, 900))
        rows.append(("test_group" if treated else "control_group", uid, "treatment" if treated else "control",
                     logins, pre, activated, start, rng.choice(["english", "french", None]), device,
                     rng.choice(["France", "Japan", "Brazil"])))
    return rows


def test_uplift_recovers_the_device_effect_on_held_out_units(spark):
    units = spark.createDataFrame(_units(), SCHEMA)
    train = units.where("pmod(xxhash64(user_id), 10) < 7")
    held_out = units.where("pmod(xxhash64(user_id), 10) >= 7")
    scored = score_uplift(held_out, fit_uplift(train, "logins")).join(
        held_out.select("experiment_group", "user_id", "device"), ["experiment_group", "user_id"]).toPandas()
    assert len(scored) == held_out.count()
    mobile = scored[scored.device == "mobile"].uplift
    other = scored[scored.device != "mobile"].uplift
    # true uplift: 4 logins on mobile, 0 elsewhere
    assert abs(mobile.mean() - 4.0) < 0.5
    assert abs(other.mean()) < 0.5
    true = np.where(scored.device == "mobile", 4.0, 0.0)
    assert np.corrcoef(true, scored.uplift)[0, 1] > 0.9
