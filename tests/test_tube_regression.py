"""The epsilon-insensitive fit is compared with a long plain descent on rows
made up for the test."""

import numpy as np

from seam.plans.wine import fit_linear_svr


def test_fit_reaches_the_least_loss(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 2))
    y = 5 + x @ [0.7, -0.4] + draw.standard_t(2, 400) * 0.5
    rows = [("red", float(t), *map(float, v)) for t, v in zip(y, x)]
    model = fit_linear_svr(spark.createDataFrame(
        rows, "segment string, quality double, a double, b double"),
        {"red": ["a", "b"], "white": ["a"]})
    got = {r["term"]: r["coefficient"] for r in model.collect()}
    z = np.column_stack([np.ones(400), x])

    def loss(w):
        return 0.5 * w[1:] @ w[1:] + np.maximum(
            0, np.abs(y - z @ w) - 0.1).sum()

    w = np.linalg.lstsq(z, y, rcond=None)[0]
    least = loss(w)
    for step in range(20_000):
        error = y - z @ w
        slope = -(np.sign(error) * (np.abs(error) > 0.1)) @ z
        slope[1:] += w[1:]
        w = w - 0.1 / 400 / np.sqrt(step + 1) * slope
        least = min(least, loss(w))
    assert loss(np.array([got["intercept"], got["a"], got["b"]])
                ) <= least * 1.0005
