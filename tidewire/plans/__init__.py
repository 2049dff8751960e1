"""Ready-made jobs: each reads a folder of tables and returns a DataFrame.

Every function takes ``(spark, tables_dir, **settings)``; ``tables_dir`` holds
one ``<table>.parquet`` per table.
"""
