"""Spark-native analytics for marketplace order data.

The package turns raw order, customer, item, payment, review and product
tables into order facts, person features, RFM segments, churn and
repeat-purchase models, and business reports. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans, prunes and distributes the work.
"""

from orderlens.config import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
__version__ = "0.1.0"
