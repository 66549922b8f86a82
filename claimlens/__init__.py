"""claimlens: claims cleaning, profiling and anomaly scoring on Apache Spark.

The package is organised by role:

* ``sources``   - reading the raw export and the typed stage tables, writing snapshots
* ``functions`` - column expressions and distributed helpers (exact quantiles, running totals)
* ``operators`` - DataFrame -> DataFrame steps: cleaning, features, profiling, rules, review
* ``model``     - the distributed isolation forest, scaler, split and evaluation metrics
* ``plans``     - end-to-end jobs that chain operators and write their outputs
* ``streaming`` - Structured Streaming jobs over claim saves
"""

__version__ = "0.1.0"
