"""quarry: load, validate, clean and analyse tabular records with Spark.

The library is a set of functions over DataFrames:

* ``quarry.sources``   reading named Parquet tables, parsing raw CSV lines, declared tables and sinks
* ``quarry.functions`` column expressions (validity rules, keyword canonicalisation, CSV field parsing)
* ``quarry.operators`` DataFrame operators (travel analytics, data quality, name clean-up, loads, sketches, models)
* ``quarry.plans``     ready-made jobs that bind the project tables to the operators, one per report
* ``quarry.streaming`` Structured Streaming jobs that keep the same reports current as rows arrive
"""

__version__ = "0.1.0"
