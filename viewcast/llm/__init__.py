"""Text corpus preprocessing for language model training: filter, deduplicate, scan, encode.

Operators take a DataFrame of documents with a text column. Those that compare documents also
require an integer id column. Nothing else in the library imports this subpackage.
"""
