"""Prepare text corpora, conversations and embeddings for training language models.

Each operator has its own module and works on DataFrames. ``queries`` applies them to a directory
of tables, and ``python -m gapwright.llm`` runs those queries from the command line.
"""

from gapwright.session import register_module_by_value

register_module_by_value(__name__)
