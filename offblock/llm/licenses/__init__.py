"""Detect each file's licence from its own notice or from a licence file in an ancestor directory."""

from offblock.llm.licenses.matching import match_licenses
from offblock.llm.licenses.scan import UNRECOGNISED, scan_licenses
from offblock.llm.licenses.templates import RESERVED, TEMPLATES

__all__ = ["RESERVED", "TEMPLATES", "UNRECOGNISED", "match_licenses", "scan_licenses"]
