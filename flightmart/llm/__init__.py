"""Operators that prepare a text corpus for training language models. The airline jobs do not depend on them.

- ``quality``: a document quality classifier combined with site-level signals.
- ``licences``: licence notice detection using a positional index of rare words.
- ``urls``: allow and block rules for hosts and paths.
- ``line_dedup``: line-level deduplication across documents.
- ``similarity``: near-duplicate clustering by word shingle overlap.
- ``fingerprints``: polynomial hashes of full texts and arbitrary spans.
- ``neighbours``: exact nearest-neighbour search over embedding vectors.
- ``bpe``: byte-pair encoding and decoding.
- ``packing``: packing documents into training sequences.
- ``sharding``: sorted shards of equal size.

A documents table has ``doc_id`` (bigint) and ``text`` columns. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
