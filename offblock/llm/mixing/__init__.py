"""Mix sources according to target weights and distribute the result across shuffled shards."""

from offblock.llm.mixing.mix import Mix, mix_sources
from offblock.llm.mixing.targets import cyclic_weights

__all__ = ["Mix", "cyclic_weights", "mix_sources"]
