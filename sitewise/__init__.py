"""sitewise: retail location analytics on Spark.

Raw extracts of a supermarket chain (sales lines, customers, staff, products,
stores, rival stores, county demographics and monthly economic indicators) are
typed and repaired into a silver layer, scored into gold marts, and analysed to
decide where the next stores should open.  Every job is a function from Spark
DataFrames to a DataFrame, so the optimizer sees one declarative plan.

Sub-packages:

* ``sources``   - reading raw extracts, the bronze load, CSV export, column repair
* ``functions`` - column expressions: parsing, text and code normalisation
* ``operators`` - reusable table operators: dedup, gap filling, exact quantiles
* ``plans``     - silver jobs, gold marts, mart reports, analysis, operations,
                  data quality and the layer pipelines
* ``streaming`` - continuous ingestion of sale-line extracts
* ``jobs``      - one entry point per named job, taking (spark, data folder)
"""

__version__ = "0.1.0"
