"""Training-data operators: clean, measure, mix, pack and store large text collections.

Each module holds one operator (a function from DataFrame to DataFrame with its
own options) and the report built on it, which takes ``(spark, data_dir)`` and
reads the ``documents``, ``pages``, ``labels`` or ``embeddings`` table of that folder.
"""
