"""starforge: warehouse-modelling jobs expressed as Spark DataFrame plans.

The library turns flat staging data into normalized and star-schema tables:
repeatable surrogate keys, distinct dimensions, wide fact tables, whole-table
constraint checks, versioned table replacement, and the reports built on top.
Every operator is a function from DataFrames to DataFrames, so Catalyst plans
the work and Spark distributes it.

Subpackages:

* ``sources``   – reading tables with declared schemas, the versioned table store.
* ``operators`` – surrogate keys, row changes, dimensions, facts, checks, graph walks.
* ``functions`` – column expressions shared by several jobs (key text, numbers, statistics).
* ``plans``     – the HR, cleaning and reviews pipelines and their report queries.
* ``streaming`` – Structured Streaming versions of the review fact and rollups.
"""

__version__ = "0.1.0"
