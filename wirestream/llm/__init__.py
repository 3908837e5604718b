"""Training-data operators: filtering, deduplication, decontamination and packing of text corpora."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so that executors need
# the libraries named in the README but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
