"""Customer-retention analytics on Spark: ledger cleaning, customer features, churn model."""
