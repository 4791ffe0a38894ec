"""Jobs that prepare text collections for training language models.

Each module holds one operator with its own general interface and a thin job of
``(spark, tables_dir)`` that applies it to a whole table with production settings.
Nothing else in the library imports this package.
"""
