"""Sources: columnar tables, JSON/CSV/text files and idempotent ingest jobs."""

from reviewlens.sources.files import (
    ParsedFile, read_business_json, read_json_lines, read_lexicon_text, read_review_csv,
    read_review_json,
)
from reviewlens.sources.tables import Tables, read_table

__all__ = [
    "ParsedFile", "Tables", "read_business_json", "read_json_lines", "read_lexicon_text",
    "read_review_csv", "read_review_json", "read_table",
]
