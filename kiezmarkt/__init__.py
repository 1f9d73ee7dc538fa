"""kiezmarkt: Spark jobs for a second-hand marketplace.

Listings, sellers, buyer messages and request tables go in as DataFrames; search pages, market
summaries, price checks, text classifications, generated listings, replies and listing audits
come out as DataFrames, each computed over whole tables with built-in Spark expressions.
"""

__version__ = "0.1.0"
