"""Share columns sum to one within their group."""

from __future__ import annotations

from pyspark.sql import functions as F


def test_retention_starts_at_one(spark, data_dir):
    from starforge.plans import listening

    df = listening.user_retention_weekly(spark, f"{data_dir}/sf0.01")
    first = df.where("week_offset = 0").collect()
    assert first and all(r.retention == 1.0 and r.active_users == r.cohort_size for r in first)
    assert df.where((F.col("retention") <= 0) | (F.col("retention") > 1)).count() == 0
