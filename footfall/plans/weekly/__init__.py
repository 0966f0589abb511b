"""Weekly time series of new users, actions and posts."""
