"""The command-line runner and the text-file line stream."""

import pytest

from logfold.__main__ import main, resolve
from logfold.plans import stations
from logfold.streaming import runner


def test_resolve_names_a_job():
    assert resolve("plans.stations.top_stations_per_phone") is stations.top_stations_per_phone
    with pytest.raises(SystemExit):
        resolve("top_stations_per_phone")
    with pytest.raises(SystemExit):
        resolve("plans.stations.no_such_job")


def test_cli_writes_result(spark, root, scratch):
    out = f"{scratch}/out"
    main(["plans.stations.dwell_by_phone_station", f"{root}/sf0.001", out])
    assert spark.read.parquet(out).count() == stations.dwell_by_phone_station(spark, f"{root}/sf0.001").count()
    with pytest.raises(Exception):
        main(["plans.stations.dwell_by_phone_station", f"{root}/sf0.001", out])
