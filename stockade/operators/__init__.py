"""Batch operators: each takes DataFrames and returns DataFrames.

Functions named ``run_<job>`` take ``(spark, root, **params)``, read the
tables of the folder ``root`` and return the job's result DataFrame.
"""
