"""Operators for preparing language-model training data.

Mixing, chat rendering, personal-data spans, near-duplicate groups, language-model
scores, sequence packing, document fingerprints, vector search, toxicity and
language identification.  Each module holds one operator with a general
interface; ``queries`` applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with their code, so a cluster needs
# numpy and pyarrow but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
