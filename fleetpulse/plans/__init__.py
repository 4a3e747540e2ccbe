"""Queries over the telemetry tables.

Every query is a function of input DataFrames. Each module also offers
``*_from(spark, data_dir)`` wrappers that read the raw tables of a data
folder and run the query over them whole.
"""
