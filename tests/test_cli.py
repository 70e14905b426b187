"""The command-line runner writes a query's result."""

import pytest

from sieveworks.__main__ import main, resolve
from sieveworks.plans import market


def test_resolve_names_plan_functions():
    assert resolve("market.find_deals") is market.find_deals
    with pytest.raises(SystemExit):
        resolve("find_deals")


def test_run_writes_parquet(spark, sf001, tmp_path):
    out = tmp_path / "zones"
    main(["market.zone_medians", sf001, str(out), "--local"])
    assert spark.read.parquet(str(out)).count() == market.zone_medians(spark, sf001).count()
