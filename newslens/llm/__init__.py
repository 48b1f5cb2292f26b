"""Corpus preparation for language model training. Nothing else in the library depends on this package.

``extraction``         main-content extraction from web pages, using per-host wrapper induction
``language``           language identification from text, markup and URL
``quality``            quality filtering with a factorisation machine
``simhash``            near-duplicate clustering
``pii``                PII span detection and redaction
``bpe``                trie-based byte-pair encoding, and decoding
``packing``            packing of documents into training sequences
``token_files``        entropy-coded files of token ids
``permutation_index``  approximate nearest neighbour search
``exact_search``       exact maximum inner product search
``queries``            queries that apply these modules to a table directory

Operators that return one row per document in their own schema read only the specified columns, so other input columns
never cause name collisions. Operators that add a column overwrite any existing column of the same name.
"""
