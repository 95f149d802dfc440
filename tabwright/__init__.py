"""Tabular feature engineering, model training and model monitoring on PySpark.

Each layer depends only on the layers listed before it:

* ``functions``: column expressions.
* ``sources``: I/O for tables, CSV files and the cluster's shared storage.
* ``operators``: dataset-agnostic DataFrame transformations.
* ``learning``: model fitting, tuning and model-based imputation.
* ``plans``: batch jobs and reports for rental demand and passenger survival.
* ``streaming``: streaming jobs.
"""

__version__ = "0.1.0"
