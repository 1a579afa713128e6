"""Composable ``DataFrame -> DataFrame`` transformations for word counting.

They share a few column names. *Lines* have ``line``, *tokens* have ``word``, *counts* have
``word`` and ``cnt``, and *rankings* add ``rank``. An operator that takes ``by`` groups by those
columns (usually ``["doc"]``), or runs over the whole corpus if ``by`` is empty.
"""
