"""tidemark: data-quality gates and a sales star schema for retail batch loads, on Spark.

Raw loads of customers, products, stores, orders and order items are checked
against ordered, declarative rules, split into staged and rejected rows with an
audit record per run, and the staged rows feed four dimensions, a sales fact
and the sales reports. Everything is expressed with the DataFrame API so that
Catalyst plans the scans, joins and aggregations.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
