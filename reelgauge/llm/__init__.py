"""Operators that turn raw documents and web pages into a training corpus.

Document operators read the columns ``doc_id`` (an integer) and ``text`` and ignore all others,
regardless of their names. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- rows with a null id are excluded from the output;
- rows with the same id are deduplicated, keeping the text that sorts first;
- empty input produces an empty result with the usual schema.

Languages, toxicity scores, topics, mixing probabilities and page texts are computed per row rather
than per id, so rows with null or duplicate ids also get a result.
"""

import sys

from pyspark import cloudpickle

# Pickle UDF code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
