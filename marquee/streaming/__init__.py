"""Continuously maintained versions of the rating, record and movies jobs."""
