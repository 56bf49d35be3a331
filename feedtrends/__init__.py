"""feedtrends: trend analytics over streams of short social posts, built on Spark.

The package decodes JSON posts carried in message-topic envelopes, extracts
hashtags, words, authors and watch-list keywords, and ranks them in sliding
windows. Around that core it offers text clean-up, stop-word lexicons, post
archives, follower lookups, client metric statistics and Avro dataset I/O.
Every job is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Python UDFs defined in this package are shipped by value, so executors
    # run them without the package being installed on every node.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
