"""Labelling laws on generated readings (gaps, missing and zero capacities, recovery)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cyclelife.operators import cycles as ops
from tests.test_cycles import SCHEMA

capacity = st.one_of(st.none(), st.just(0.0), st.floats(min_value=0.5, max_value=2.5, allow_nan=False))
battery = st.lists(st.tuples(st.integers(1, 40), capacity), min_size=1, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["A", "B", "C"]), battery, min_size=1))
def test_labelling_laws(spark, units):
    rows = [(u, c, 0.0, 3.7, -2.0, 25.0, cap) for u, samples in units.items() for c, cap in samples]
    readings = spark.createDataFrame(rows, SCHEMA)
    out = ops.labelled_cycles(readings, 0.8).orderBy("Battery_ID", "Cycle_Number").collect()
    last = {}
    for r in out:
        assert r["RUL_Cycles"] >= 0
        prev = last.get(r["Battery_ID"])
        assert prev is None or r["RUL_Cycles"] <= prev
        last[r["Battery_ID"]] = r["RUL_Cycles"]
        assert 0.0 <= r["Normalized_Cycle"] <= 1.0
    for u in units:
        mine = [r for r in out if r["Battery_ID"] == u]
        with_cap = [r for r in mine if r["Capacity_Ah"] is not None]
        if with_cap and with_cap[0]["Capacity_Ah"] != 0:
            assert abs(with_cap[0]["SOH_Percent"] - 100.0) < 1e-9
        assert mine[-1]["RUL_Cycles"] == 0
    eol = {}
    for r in ops.eol_ratio_sensitivity(readings).collect():
        eol.setdefault(r["Battery_ID"], []).append((r["EOL_Ratio"], r["EOL_Cycle"]))
    for seq in eol.values():
        cycles = [c for _, c in sorted(seq)]
        assert cycles == sorted(cycles, reverse=True)
