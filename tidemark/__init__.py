"""tidemark: build and maintain analytics tables on Spark.

The library turns raw shop extracts into staged models and marts, keeps them
current with incremental loads (append, keyed delete+insert, event-time
windows), evolves their schemas, records type-2 history, enforces contracts
and runs data-quality and freshness checks.  Every operator is a function
from DataFrames to a DataFrame; a small writer publishes results as catalog
tables so that a failed build never replaces a good table.

Sub-packages:

* ``sources``   – reading tables, event-time slices, series, CSV seed parsing
* ``functions`` – Column helpers where SQL semantics differ from Spark's
* ``operators`` – incremental loads, schema policies, history, quality rules
* ``sinks``     – the catalog writer (staged publish, views, layouts)
* ``plans``     – the shop models and the named jobs built from them
* ``streaming`` – Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
