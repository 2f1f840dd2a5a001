"""clickwork: click-through-rate prediction and recommendation on Spark.

Raw click logs, ratings and short text become feature tables, fitted models,
score tables and metric tables. Every pass over the data is a Spark job built
from the public DataFrame, SQL and ``pyspark.ml`` APIs.
"""

__version__ = "0.1.0"
