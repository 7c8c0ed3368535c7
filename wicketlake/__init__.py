"""Cricket analytics on Apache Spark.

The package turns two landed feeds, match records and ball-by-ball deliveries,
into cleaned tables, player, team and tournament statistics, season standings
and a match-winner model.  Every operator is a function from DataFrames to a
DataFrame, so Catalyst sees whole plans and a cluster runs them unchanged.

Layout:

* ``sources``   - declared raw schemas, readers for the feeds and lookups,
                  versioned table writes.
* ``functions`` - scalar column expressions shared by operators.
* ``operators`` - cleaning, innings, players, teams, tournament, data quality,
                  model features, evaluation and the winner model.
* ``streaming`` - Structured Streaming jobs over the ball and match feeds.
* ``plans``     - ready-made jobs of ``(spark, data_dir)`` that read the
                  tables in a folder and run one analysis end to end.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are sent with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
