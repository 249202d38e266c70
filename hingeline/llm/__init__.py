"""Prepare text corpora for language-model training: identify, deduplicate, scan, tokenise, pack.

The subpackage uses two data formats:

* *documents* have an integer id and a text, by default in ``doc_id`` and ``text``. Null text is
  treated as empty, and no other column is read unless an argument names it;
* *token ids* are stored as one ``binary`` value per text, in little-endian uint32 format.

Per-document operators are column functions. Cross-document operators take and return DataFrames,
and materialise reused intermediate results in the session's shared checkpoint directory.
"""
