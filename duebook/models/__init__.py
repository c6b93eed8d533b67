"""Risk scores, segments, forecasts and projections learned from payment history."""
