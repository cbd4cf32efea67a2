import numpy as np
import pytest

from starforge.plans import approx


@pytest.fixture(params=["sf001", "odd"])
def data(request, sf001, odd, duck_sf001, duck_odd):
    return (sf001, duck_sf001) if request.param == "sf001" else (odd, duck_odd)


def test_distinct_customers_within_error(spark, data):
    folder, duck = data
    exact = dict(duck.execute(approx.APPROX_DISTINCT_CUSTOMERS_EXACT_SQL).fetchall())
    got = {r.l_suppkey: r.approx_customers
           for r in approx.approx_distinct_customers_per_supplier(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - d) / d for k, d in exact.items()]
    assert max(errors) <= 0.15
    assert np.mean([e <= 0.05 for e in errors]) >= 0.95


def test_heavy_suppliers_match_exact_counts(spark, data):
    folder, duck = data
    rows = duck.execute(approx.HEAVY_SUPPLIER_COUNTS_SQL).fetchall()
    total = rows[0][2]
    counts = {k: n for k, n, _ in rows}
    got = {r.l_suppkey: r.est_lines for r in approx.approx_heavy_suppliers(spark, folder).collect()}
    must = {k for k, n in counts.items() if n >= 0.01 * total}
    assert must <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.005 * total
        assert counts[k] <= est <= counts[k] + 0.005 * total


def test_heavy_hitters_on_skewed_made_rows(spark):
    # One key holds a third of the rows, a few keys are near the threshold.
    rows = [(1,)] * 3000 + [(2,)] * 95 + [(3,)] * 110 + [(k,) for k in range(10, 5810)]
    df = spark.createDataFrame(rows, "k long").repartition(7)
    got = {r.k: r.est for r in approx.heavy_hitters(df, "k", 0.01).collect()}
    n = len(rows)
    want = {k: c for k, c in {1: 3000, 2: 95, 3: 110}.items() if c >= 0.01 * n}
    assert got == want


def test_price_quantiles_within_rank_error(spark, data):
    folder, duck = data
    prices = {}
    for n_name, price in duck.execute(approx.NATION_PRICES_SQL).fetchall():
        prices.setdefault(n_name, []).append(price)
    got = approx.approx_price_quantiles_by_nation(spark, folder).collect()
    assert {r.n_name for r in got} == set(prices)
    for r in got:
        vals = sorted(prices[r.n_name])
        n = len(vals)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.n_name, q, v)
            assert min(abs(i - q * n) for i in ranks) <= max(1.0, 0.01 * n) + 1
