"""custos: governed delivery of review data on Apache Spark.

Raw review deliveries are validated against a declared rule set, standardized
into typed rows, reduced to the latest version of each review, stored in a
table partitioned by ingestion day and served to teams with personal data
hashed, partly masked or redacted according to the caller's role.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
builder made of Spark's built-in expressions, so plans stay inside Catalyst
and whole-stage code generation and run the same on one machine or a cluster.
"""
