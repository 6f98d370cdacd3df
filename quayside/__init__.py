"""quayside: a Spark-native batch warehouse for a marketplace's daily deliveries.

Dated CSV deliveries land in a RAW layer, load into typed, date-partitioned
staging tables with strict validation and all-or-nothing replace-by-date
writes, are checked for key and reference integrity, and rebuild CORE
dimensions and an order fact from the newest (or any earlier) snapshot, from
which order, delivery, payment and revenue reports are computed.
"""

__version__ = "0.1.0"
