"""Text tokenization and compact file storage for token ids."""

from offblock.llm.tokens.bpe import BytePairEncoding
from offblock.llm.tokens.file_format import TokenFile
from offblock.llm.tokens.files import read_token_files, write_token_files

__all__ = ["BytePairEncoding", "TokenFile", "read_token_files", "write_token_files"]
