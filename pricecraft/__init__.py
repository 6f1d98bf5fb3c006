"""pricecraft: retail demand forecasting and price recommendation on Spark.

The package turns raw point-of-sale drops into daily product series, builds
calendar, lag and seasonal features, fits demand models over the whole
catalogue, scores a grid of candidate prices per product, picks the best price
inside business bands and produces audit and reporting tables.  Every step is a
``DataFrame -> DataFrame`` function so that Spark plans, partitions and
shuffles the work.
"""

__all__ = ["config", "session"]
