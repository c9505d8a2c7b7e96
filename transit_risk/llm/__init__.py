"""Preparing text corpora for language-model training with Spark.

Each module holds one operation on a table of documents (or web pages, or chat turns):

* ``near_duplicates``: groups of nearly equal documents;
* ``repeated_passages``: long passages that stand in more than one place;
* ``contamination``: benchmark texts that occur in the documents;
* ``quality_rules``: threshold rules on simple text statistics;
* ``token_counts``: number of tokens per document;
* ``quality_model``: a learned quality score;
* ``languages``: language identification;
* ``byte_bpe``: encoding to token ids and back;
* ``web_archive``: writing and reading WARC archives;
* ``chat``: merging logged conversation snapshots and rendering them;
* ``vector_search``: the nearest embeddings of given ones;
* ``lexical_search``: the documents that best match the words of given texts;
* ``periodic_runs``: passages that repeat themselves back to back.
"""
