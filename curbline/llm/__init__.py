"""Text preprocessing operators for language model training.

Nothing else in the library depends on this package. ``documents`` defines the conventions shared
by all operators, and ``jobs`` applies each operator to a data directory.
"""
