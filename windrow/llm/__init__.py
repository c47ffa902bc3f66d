"""Text corpus preprocessing for language model training.

Nothing else in windrow imports this package, and it is the only one that requires pyahocorasick,
tokenizers, xxhash and zstandard.

Unless documented otherwise, operators expect one row per document, with an integer `doc_id` and a
`text` column. Operators that add columns preserve existing ones, but overwrite on a name conflict.
"""
