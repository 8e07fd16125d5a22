"""Text operators for preparing large document collections for model training.

Each module holds one operator as functions over DataFrames, and a ``*_job``
function that applies it to the tables stored under one folder.
"""
