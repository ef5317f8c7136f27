"""Text corpus preprocessing for language model training.

The operators take a DataFrame with a ``text`` column. Per-document operators return all input
columns plus their output columns, overwriting any with the same name. The other operators return
the columns listed in their docstrings and ignore extra input columns.

Texts are never truncated, and empty input produces empty output.
"""
