"""Operators that prepare text corpora for training language models.

Documents are tables with a ``doc_id``, a ``text`` and metadata columns; chats
are tables of turns.  Each module holds one operator and the job that applies
it to a folder of stored tables.  Nothing else in the library imports this
package.
"""
