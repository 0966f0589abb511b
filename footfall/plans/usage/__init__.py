"""Active users, streaks and sessions."""
