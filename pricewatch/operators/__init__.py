"""DataFrame -> DataFrame building blocks.

The canonical offer shape used by the analytics operators is
``product STRING, obs_date DATE, seller STRING, price_cents BIGINT``: one
observation per row, already deduplicated, with the price in whole cents so
sums and means are exact.
"""
