"""Report operators: weeks, shares, models, brands, mart layout and data quality."""
