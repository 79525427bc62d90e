"""Text preprocessing for LLM training: archives, extraction, filtering, deduplication and mixing.

Document rows have an integer ``doc_id`` and a ``text``; page rows have ``page_id``, ``url`` and
``html``. Operators that add columns overwrite existing columns of the same name and preserve all
others, regardless of their names. Empty input produces an empty result.
"""

from gridlens.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
