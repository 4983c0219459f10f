"""strata: a layered (bronze / silver / gold) sales warehouse built on Spark.

The library turns raw CRM and ERP extracts into a cleansed silver layer and a
gold star schema, and ships the loads, quality checks, reports, delivery-feed
ingestion and streaming jobs that run around it.  Everything is expressed with
Spark DataFrames so that Catalyst plans and distributes the work.
"""

AS_OF_DEFAULT = "2025-01-01 00:00:00"
