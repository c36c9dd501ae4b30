"""Training-data operators over a corpus of documents: scoring, near-duplicates, mixing, sharding, packing.

Nothing else in the package imports this subpackage; it uses the session helpers of the rest.
"""
