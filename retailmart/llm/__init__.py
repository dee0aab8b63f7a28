"""Operators that turn crawled pages, documents and chats into training data for language models.

================== ======================================================================
``url_filter``     Filter out blocklisted URLs with a Bloom filter and an exact join
``site_templates`` Extract the main text of pages by removing per-site boilerplate
``quality``        Filter out repetitive or incompressible text by compression ratio
``line_dedup``     Remove near-duplicates of earlier lines with an exact similarity join
``substrings``     Remove duplicate paragraphs and passages
``near_dedup``     Cluster near-duplicate documents
``mixing``         Replicate documents so that sources reach their target weights
``packing``        Pack tokenized documents into fixed-length sequences
``transcripts``    Parse raw chat transcripts into turns and roles and render them
``neighbours``     Find the nearest neighbours of embeddings
================== ======================================================================

Operators that return input rows preserve all extra columns, regardless of name. A column is
overwritten only if it has the same name as one of the operator's output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code into task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
