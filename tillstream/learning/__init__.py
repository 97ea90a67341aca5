"""Models trained on order data: fraud risk, outlier scoring and hourly forecasting."""
