"""vinlake: a PySpark analytics library for product-review and supplier-quality data.

Layers follow the usual lakehouse split: a raw review layer loaded from landing CSV
files, a star schema (four dimensions and one fact), and reporting tables built from it.
Around them sit text enrichment and search, a metrics model, data-quality checks and
column masking.  Every job is a DataFrame plan; see README.md for the module map.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions sent to executors (pandas UDFs, grouped maps) are pickled with their
# code, so executors need no separate installation of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
