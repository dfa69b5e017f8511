"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame; ``jobs``
holds the publishing jobs that write results to databases and folders.
"""
