"""Text corpus preprocessing for language model training.

Operators take DataFrames and return DataFrames; ``queries`` applies them to a data directory.
Nothing else in the library depends on this package.
"""
