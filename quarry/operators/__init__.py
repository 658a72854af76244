"""DataFrame operators: analytics, data quality, name clean-up, loads, sketches and models."""
