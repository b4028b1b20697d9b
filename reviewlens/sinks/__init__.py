"""Sinks: keyed result sets (upsert, atomic replace) and search-index bulk files."""

from reviewlens.sinks.index import bulk_lines, document_id, index_documents, write_bulk_files
from reviewlens.sinks.result_set import KeyedResultSet, KeyRejected, check_keys

__all__ = [
    "KeyRejected", "KeyedResultSet", "bulk_lines", "check_keys", "document_id",
    "index_documents", "write_bulk_files",
]
