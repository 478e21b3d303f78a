"""returnlens: order-return (return-to-origin) analytics on Spark.

The package loads marketplace order exports and delivery-outcome reports,
labels each sub-order as returned or not, derives calendar, geographic,
price, address and product features, reports return rates and data
quality, prepares balanced training sets, trains and compares MLlib
classifiers, and scores orders in batch or as a stream.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst can prune, push down and pipeline it.
"""

__all__ = ["session"]
