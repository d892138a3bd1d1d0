"""Text corpus preparation for language-model training: filtering, deduplication, redaction and tokenization.

Every operator takes a DataFrame with ``doc_id`` and ``text``. :mod:`creditloom.llm.documents` describes how the
operators handle edge-case rows, and :mod:`creditloom.llm.queries` applies each of them to a directory of tables.
"""
