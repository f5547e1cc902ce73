"""Click-fraud analytics on Spark: from raw ad clicks to install probabilities and blacklists."""

__version__ = "0.1.0"
