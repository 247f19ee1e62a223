"""Operators that prepare LLM training data from a web crawl.

Most take a DataFrame of documents with ``doc_id`` and ``text`` columns, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated on read.
- A document is identified by its ``doc_id`` and text together. A null id is valid and sorts first. Duplicate rows
  of a document all get the same result.
- Other columns are never read, regardless of their names. Functions that return documents pass them through, and
  update ``n_chars`` if it is present.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
