"""Built-in column expressions: text parsing, grid time arithmetic,
percentile interpolation and the pinball loss."""
