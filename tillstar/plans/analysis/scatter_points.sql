SELECT x, y, intercept + slope * x AS fitted, y - fitted AS residual FROM {{trend_points}}, {{linear_fit}}
