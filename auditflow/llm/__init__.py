"""Operators that prepare text corpora for model training.

Each module holds one operator with a general interface over any DataFrame;
``queries`` applies them to a folder of corpus tables:

* ``language_id``     naive Bayes language identification
* ``quality``         pairwise-ranked quality scores
* ``exact_dedup``     exact duplicates by tree-merged digest runs
* ``simhash``         near duplicates by fingerprint balls
* ``mixture``         mixing sources to target weights
* ``url_filter``      URL rules and character language models
* ``token_files``     compressed token-id files
* ``vector_search``   exact top-k inner products
* ``packing``         packing token sequences by cutting-stock patterns
* ``token_counts``    byte-level BPE token counts
* ``source_audit``    how the words of sources differ
* ``line_dedup``      dropping lines that earlier documents hold
* ``token_alignment`` matching tokens of two vocabularies
"""
