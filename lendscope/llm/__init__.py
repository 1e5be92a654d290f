"""Preparing training text: filtering, de-duplication, extraction and packing.

Every operator takes DataFrames and returns DataFrames; :mod:`queries` binds
them to the stored ``documents``, ``pages``, ``benchmark`` and ``labels``
tables. Nothing else in the library imports this subpackage.
"""
