"""Analytics over the weekly activity logs of a university learning portal, on Apache Spark."""

__version__ = "0.1.0"
