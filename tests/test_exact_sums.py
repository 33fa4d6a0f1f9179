"""Energy sums keep readings that whole ten-thousandths cannot hold."""

import pytest

from chargelens.functions.numeric import sum_kwh, units_to_kwh


@pytest.mark.parametrize("reading", [0.00004, 1e15, 12.3456, 99999.99, -3.5])
def test_three_equal_readings(spark, reading):
    df = spark.createDataFrame([(reading,)] * 3 + [(None,)], "energy_kwh double")
    assert df.agg(units_to_kwh(sum_kwh("energy_kwh"))).first()[0] == pytest.approx(3 * reading, rel=1e-12)


def test_no_reading(spark):
    assert spark.createDataFrame([(None,)], "energy_kwh double").agg(units_to_kwh(sum_kwh("energy_kwh"))).first()[0] is None
