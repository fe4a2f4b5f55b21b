"""Operators for preparing language-model training data from tables of documents.

- ``near_duplicates``: classes of near copies from weighted minwise signatures and exact checks.
- ``mixing``: a mix of sources with target shares, by order sampling.
- ``url_rules``: allow and block rules with wildcards, all matched at once.
- ``token_spans``: token counts of the parts of a text, from one encoding of the whole.
- ``language``: the language of a text, from kernels on character n-grams.
- ``quality``: text statistics, fixed rules and boosted trees that reject poor texts.
- ``pieces``: encoding to the likeliest vocabulary pieces and exact decoding.
- ``tool_calls``: tool calls linked to results, ordered, checked and written as canonical JSON.
- ``token_codes``: token ids in files that give any single token without decoding a block.
- ``fingerprints``: similarity-preserving fingerprints and the search for close ones.
- ``centroids``: exact centroid clustering of vectors, by walks along lists of neighbouring centroids.
- ``merges``: byte-pair encoding by ranked merges, and decoding.
- ``alignment``: groups of tokens of two vocabularies that cover the same bytes, and how common their links are.
- ``jobs``: ready-made queries over a folder of tables, each ``f(spark, root) -> DataFrame``.

Python on executors reads Arrow batches in slices of a few megabytes, so that memory stays bounded
whatever the length of the texts.
"""
