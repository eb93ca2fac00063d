"""Lazy DataFrame-to-DataFrame transformations.

Many take `keys`, the columns that identify a time series: empty for the single city-wide series,
or `HOUSEHOLD_KEY` or `AREA_KEY` to process each household or area separately.
"""
