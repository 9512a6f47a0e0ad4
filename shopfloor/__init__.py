"""shopfloor: retail sales analytics on Spark.

Reads typed order, order-line, product, store and customer tables; computes
daily top products, monthly category metrics, store outliers and a family of
related analyses, curation steps and data-quality checks; maintains them
incrementally and as streams; and generates seeded retail datasets of any
size. Everything is expressed with Spark DataFrame operations.
"""

__version__ = "0.1.0"
