"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Document operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
They handle edge cases consistently (see ``documents.deduplicate_documents``): rows with a null id
are dropped, rows are deduplicated by id, and null text is treated as empty.
"""

from tastemill.plans.tasks import register_module_by_value

register_module_by_value(__name__)
