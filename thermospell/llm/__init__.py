"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in thermospell imports this package. Its operators read only the specified columns, and those
that return input rows wrap them in a single struct, so pass-through columns cannot cause name collisions.
"""
