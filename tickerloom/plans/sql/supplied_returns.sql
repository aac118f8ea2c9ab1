SELECT * FROM return_estimates WHERE isfinite(mu)
