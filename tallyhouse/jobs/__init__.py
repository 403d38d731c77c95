"""Built-in jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs read the raw tables and write any output to a new subdirectory of the cluster's shared
directory. To persist a warehouse at a fixed location across runs, use
:class:`tallyhouse.plans.warehouse.Warehouse` or the CLI.
"""
