"""User behaviour models. All are trained on historical data only, and predictive ones are evaluated out of time."""
