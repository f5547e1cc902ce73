"""Batch jobs. Each takes a SparkSession and an input data directory, and returns a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a new directory on shared
storage. Jobs that can be expressed in SQL have a ``.sql`` file of the same name next to their code.
"""
