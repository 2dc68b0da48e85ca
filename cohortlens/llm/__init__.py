"""Text and vector operators for building language-model training data.

Every module holds one operator with a general interface, and the query that
applies it to a folder of tables: ``(spark, table_folder) -> DataFrame``.
"""
