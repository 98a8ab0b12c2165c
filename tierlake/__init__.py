"""tierlake: a layered (bronze, silver, gold) banking data pipeline on Apache Spark.

Raw client and account extracts and a JSON transaction topic are landed in
bronze, cleaned and de-duplicated into versioned silver tables, tracked as a
slowly changing client dimension, aggregated into gold marts and published as
serving tables.  Every step is a DataFrame, SQL or Structured Streaming job.
"""

__version__ = "0.1.0"
