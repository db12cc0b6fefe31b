"""Train an n-gram language model with Katz backoff and score documents with it."""

from offblock.llm.katz.model import KatzModel
from offblock.llm.katz.scoring import score_documents
from offblock.llm.katz.training import train_katz

__all__ = ["KatzModel", "score_documents", "train_katz"]
