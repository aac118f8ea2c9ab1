SELECT DISTINCT * FROM covariance_estimates WHERE isfinite(cov)
