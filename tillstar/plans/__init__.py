"""Batch jobs and reports as named queries, each a function of a SparkSession and a folder of tables.

Queries never modify their input folder. Those that write use a scratch warehouse initialised from the folder's
tables. Where a query can be expressed in SQL, a reference ``.sql`` file sits beside it and the tests compare the results.
"""
