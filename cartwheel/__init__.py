"""cartwheel: an online-shop analytics engine on Spark.

Master-data extracts, CSV feeds and a multiplexed record stream become a star
schema (two facts, five dimensions) and a set of revenue, order, product,
customer, stock and promotion reports.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
