"""Operations on text corpora: counting and storing tokens, mixing, scanning,
fingerprinting, deduplicating, sharding and scoring documents.

Operators take a ``documents`` DataFrame (``doc_id``, ``text``, ``source``) and
ignore every other column. NULL text counts as empty text throughout.
"""
