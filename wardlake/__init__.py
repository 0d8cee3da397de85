"""Load FHIR bundles into clinical tables, report on them and publish the results, with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
