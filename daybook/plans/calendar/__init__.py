"""The business-day calendar and the as-of date of each delivery."""
