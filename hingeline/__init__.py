"""Train, tune, score and evaluate binary classifiers on Spark.

The package uses three kinds of table:

* *points* have a feature vector ``x`` (``array<double>``) and, when labelled, ``y`` (-1 or +1);
* *scored rows* have a raw ``score``, where a value above 0 predicts the positive class;
* *models* have one row per linear model, tree node or kernel prototype.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
