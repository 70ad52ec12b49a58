"""Preparing crawled text as training data for language models.

Each module holds one operator on plain DataFrames, plus a thin job of
``(spark, root)`` that applies it to a stored table:

* ``page_text``      main text of web pages
* ``secret_scan``    credentials in documents, with a trained false-positive filter
* ``line_rules``     line-first cleaning and document quality rules
* ``token_counts``   token counts kept in a digest cache
* ``simhash``        near-duplicate documents by fingerprint distance
* ``suffix_dedup``   repeated byte passages across documents
* ``pu_quality``     quality scores learnt from positive and unlabelled text
* ``packing``        documents packed into fixed-length training sequences
* ``decontaminate``  benchmark passages in documents
* ``phrase_dedup``   repeated word passages within and across documents
* ``pivot_clusters`` embeddings grouped around centroids
* ``setsketch``      near-duplicate documents by overlap of word shingles
* ``importance``     documents drawn to resemble a target collection
"""
