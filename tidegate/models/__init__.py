"""Advisory models for forecasting and reviewing the job's batches. No job run depends on them."""
