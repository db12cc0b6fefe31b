"""Near-duplicate detection using an exact Jaccard similarity join on sets of word shingles."""

from offblock.llm.jaccard.join import (
    SimilarityJoin,
    drop_near_duplicates,
    mark_near_duplicates,
    similarity_join,
)
from offblock.llm.jaccard.space import Similarity

__all__ = [
    "Similarity",
    "SimilarityJoin",
    "drop_near_duplicates",
    "mark_near_duplicates",
    "similarity_join",
]
