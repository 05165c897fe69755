"""The bucketed silver layout profiles with one small shuffle and the same rows."""

from __future__ import annotations

import os

from helpers import as_bag
from regilake.operators.profile import multi_month_profile
from regilake.schemas import COMPANIES, PARTNERS
from regilake.sources.bucketed import save_bucketed_snapshots
from regilake.sources.lake import Lake


def test_bucketed_profile(spark, medium_dir, workdir):
    lake = Lake(spark, medium_dir)
    save_bucketed_snapshots(lake.companies(), COMPANIES, "empresas_bucketed", 8,
                            os.path.join(workdir, "empresas"))
    save_bucketed_snapshots(lake.partners(), PARTNERS, "socios_bucketed", 8,
                            os.path.join(workdir, "socios"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = multi_month_profile(spark.table("empresas_bucketed"), spark.table("socios_bucketed"),
                                 check=False)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert plan.count("Bucketed: true") == 2
        want = multi_month_profile(lake.companies(), lake.partners(), check=False)
        assert as_bag(df.collect()) == as_bag(want.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
