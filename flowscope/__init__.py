"""flowscope: network-flow intrusion analytics on Spark.

Cleans flow tables and raw capture files, profiles them, splits and rebalances
them, trains and evaluates random-forest attack classifiers with MLlib, scores
tables and live topics, and turns scored flows into traffic metrics, alerts and
dashboard time series.
"""

__version__ = "0.1.0"
