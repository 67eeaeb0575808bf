"""Reading feed tables, API responses and landed raw bodies."""
