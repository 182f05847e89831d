"""vitrine.llm: preparing text corpora for training language models.

Each module holds one operator and the job that applies it to the tables of a folder:

- ``main_text``: main text of web pages, by a recurrent block labeller.
- ``chat_format``: conversations as template text with a loss mask.
- ``decontamination``: benchmark passages inside documents.
- ``simhash``: near-duplicate documents by fingerprint distance.
- ``exact_dedup``: documents with equal texts.
- ``quality``: a quality classifier.
- ``mixing``: mixing sources to target weights.
- ``sharding``: contiguous shards of equal size.
- ``line_dedup``: lines repeated across documents.
- ``toxicity``: toxicity scores from the nearest labelled examples.
- ``prefix_trie``: openings that conversations share.
- ``spelling_variants``: words one letter apart, and their common form.
- ``repeated_passages``: passages that stand in several places.
"""
