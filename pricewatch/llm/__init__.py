"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with its own general interface and, where a job
reads the stored tables, a thin ``(spark, tables_dir)`` function at its end:

- :mod:`token_counts`     token counts from distinct pre-tokens
- :mod:`url_filter`       host and path rules, and a listed-URL filter
- :mod:`decontamination`  benchmark passages found by greedy string tiling
- :mod:`token_files`      compressed token-id blocks, written and read back
- :mod:`near_duplicates`  five-word shingle Jaccard join
- :mod:`quality`          counting rules and compression bands
- :mod:`bpe`              BPE encoding through a word transducer, and decoding
- :mod:`personal_data`    personal-data spans, selected by boosted trees
- :mod:`sharding`         byte-balanced shards by histogram sort
- :mod:`centroid_clusters` clusters of embeddings from bit planes
- :mod:`odd_sketches`     near copies by three-word shingles
- :mod:`conversation_repair` cheapest repair of conversations
- :mod:`repeated_passages` passages repeated across documents
"""
