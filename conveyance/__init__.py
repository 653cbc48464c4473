"""conveyance: property-sales analytics on Spark.

Lands sales, bank-rate and price-index files, checks them, models them as a star
schema with a type-2 property history and the rate in force at each sale, and
answers market questions (exact medians, trends, rankings, rate-adjusted
valuations, masked views) as lazy DataFrames. See ``conveyance.queries`` for the
named questions and the README for the layout.
"""
