"""Text corpus preprocessing for language model training.

* ``html_extraction``: main content extraction and site boilerplate removal for web pages.
* ``quality_rules``, ``quality_classifier``: rule-based and supervised quality filtering.
* ``near_dedup``, ``substring_dedup``, ``embedding_dedup``: fuzzy, substring and semantic dedup.
* ``language_id``: training and inference for language identification.
* ``collocations``, ``phrase_mining``: collocation ranking and frequent phrase mining per language.
* ``conversations``, ``prefix_trie``: shared prefix detection across conversations.
* ``personal_data``: PII detection and masking (contact details, account numbers and secrets).
* ``token_counts``, ``mixing``, ``packing``: token counting, data mixing and sequence packing.

Documents have an integer ``doc_id`` and a ``text`` column. Other columns pass through unchanged,
unless an output column of the same name overwrites them. Empty input produces empty output.
"""
