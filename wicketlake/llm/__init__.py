"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame:

* ``exact_dedup``     - equal texts, one copy stays.
* ``ngram_join``      - texts that share most of their word shingles.
* ``suffix_dedup``    - byte passages that repeat an earlier document.
* ``line_dedup``      - lines made from a template that recurs across documents.
* ``decontamination`` - passages of a benchmark inside documents.
* ``quality``         - quality score learned from labelled documents.
* ``language_id``     - language of web pages from several kinds of evidence.
* ``html_text``       - main text of web pages.
* ``mixing``          - share of each source in a training mix.
* ``sharding``        - shuffled, evenly filled shards.
* ``passage_dedup``   - word passages that start earlier in the corpus.
* ``run_collapse``    - stretches of words that repeat themselves.
* ``clustering``      - vectors grouped around centroids.

``queries`` has ready-made jobs of ``(spark, data_dir)``.  Nothing else in the
library depends on this package.
"""
