"""Preparing training data for language models at corpus scale.

Each module holds one operation together with the job that applies it to a
whole table: scanning for secrets, linking near-duplicate vectors and texts,
packing and sharding documents, predicting language, quality and toxicity,
removing benchmark passages, and writing web archives.
"""
