"""Least squares per date against numpy on made-up rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from aerolake.operators.model import linear_coefficients, score_linear


def test_coefficients_and_fitted_values(spark):
    rng = np.random.default_rng(3)
    rows = []
    for day in (1, 2):
        x1, x2 = rng.uniform(0, 30, 50), rng.uniform(0, 20, 50)
        y = 5 + 0.7 * x1 - 1.3 * x2 + rng.normal(0, 1, 50)
        rows += [(dt.date(2026, 6, day), float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)]
    # A date whose two features move together: coefficients are not unique.
    rows += [(dt.date(2026, 6, 3), float(t), float(2 * t + 1), float(t * 3)) for t in range(5)]
    df = spark.createDataFrame(rows, "ds date, temperature double, windspeed double, value double")
    coefs = {r["ds"]: r for r in linear_coefficients(df).collect()}
    for day in (1, 2):
        sub = [r for r in rows if r[0] == dt.date(2026, 6, day)]
        a = np.array([[1, r[1], r[2]] for r in sub])
        want = np.linalg.lstsq(a, np.array([r[3] for r in sub]), rcond=None)[0]
        got = coefs[dt.date(2026, 6, day)]
        np.testing.assert_allclose([got["intercept"], got["coef_temperature"],
                                    got["coef_windspeed"]], want, rtol=1e-9)
    collinear = coefs[dt.date(2026, 6, 3)]
    assert collinear["intercept"] is None and collinear["n"] == 5
    fitted = score_linear(df).where(F.col("ds") == dt.date(2026, 6, 3)).collect()
    for r in fitted:
        assert abs(r["prediction"] - r["value"]) < 1e-9
