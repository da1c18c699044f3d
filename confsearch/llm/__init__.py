"""Jobs that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames, and a thin job
``job(spark, data_dir) -> DataFrame`` that applies it to the tables of a data folder:

* ``secret_scan``      -- credentials in texts, found through a trigram inverted index
* ``toxicity``         -- a classifier chain over text categories
* ``chat_tree``        -- conversations packed as prefix trees of tokens
* ``decontamination``  -- benchmark passages in documents, by edit distance
* ``url_rules``        -- allow and block rules that reach the aliases of a page
* ``sharding``         -- documents packed into shards of equal size
* ``web_archive``      -- Zstandard-compressed WARC files, written and read
* ``near_duplicates``  -- SimHash fingerprints linked through Golay codes
* ``mixing``           -- copies per document so that sources reach target shares
* ``vantage_search``   -- nearest neighbours in vantage-point trees
* ``lexicon_prints``   -- document fingerprints from words of middling frequency
* ``spelling``         -- misspelt words led to the form that most texts use
* ``hard_negatives``   -- vectors of other labels that score nearly as well as a positive

``components`` and ``tables`` are shared by several of them.
"""
