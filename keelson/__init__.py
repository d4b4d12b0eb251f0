"""keelson: order, messaging, configuration, request-log and document-corpus jobs on Spark.

Every job is a plain function from DataFrames (or a table folder) to a DataFrame, built from
Spark's built-in expressions so Catalyst can push filters down, prune columns and plan the
shuffles. Writers and streaming jobs live beside the batch jobs they mirror.
"""

__version__ = "0.1.0"

from keelson.functions.shipping import ship_by_value

# Python helpers that run inside tasks travel with the task, so executors need no installed copy.
ship_by_value(__name__)
