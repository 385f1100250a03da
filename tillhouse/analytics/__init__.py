"""Customer, campaign, pricing, market basket, risk and data quality analytics on the data lake tables."""
