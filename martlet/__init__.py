"""martlet: a Spark-native retail order warehouse.

Raw order, order-line, product, category, supplier, coupon, customer and
sign-in tables are cleaned, joined into an order-line fact and summarised
into marts. Every job is a composition of DataFrame operations that Spark
plans and runs; I/O sits at the edges and paths come from the caller.

Subpackages:

* ``sources``   readers and writers: Parquet, CSV, JSON, Avro, workbooks,
                JDBC and the warehouse catalog.
* ``functions`` column expressions (month labels, exact money, hashing).
* ``operators`` reusable DataFrame operators (cleaning, the suffixing
                join, gap-filled monthly series, growth rates, sketches).
* ``plans``     the jobs: fact, marts, analytics, data-quality reports,
                ingestion and refresh.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
