"""Operators that prepare text, vectors and web pages for language-model training.

Each module holds one operator over a DataFrame and the ready-made job that runs
it over the raw tables. Nothing outside this sub-package imports it.
"""

import lakeload
from pyspark import cloudpickle

# Python workers may not have this package installed: ship its code with the task.
cloudpickle.register_pickle_by_value(lakeload)
