"""DataFrame → DataFrame operators: bar cleaning, sessions, samples,
indexing, forecasts and losses, linear quantile regression, the notebook
preset, metric logs, the download catalogue, exploration and exact
distributed percentiles."""
