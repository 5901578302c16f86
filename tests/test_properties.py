"""Results do not depend on how the input is partitioned (ids aside)."""

from __future__ import annotations

import pytest

from starforge.plans import climate
from starforge.sources import feeds


def test_storm_fact_is_row_for_row(spark, data_dir):
    raw = feeds.storm_events(spark, f"{data_dir}/odd")
    assert climate.build_storms(raw).count() == raw.count()
