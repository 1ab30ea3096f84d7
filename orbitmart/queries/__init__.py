"""Built-in queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that write tables use a scratch warehouse under the shared checkpoint folder and return
rows read back from it. To persist the tables, call the job in ``plans`` with your own warehouse.
"""
