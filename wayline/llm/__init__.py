"""Text corpus preprocessing for language model training.

* Filtering and scoring: ``url_filter``, ``quality``, ``cross_entropy``.
* Deduplication: ``repeated_spans``, ``line_chunks``, ``simhash``.
* Training data preparation: ``mixing``, ``packing``, ``preferences``.
* Embedding search: ``impact_search``.

``queries`` applies them to a directory of tables. The rest of the library does not depend on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
