"""Audience breakdowns by age, gender, OS and location."""
