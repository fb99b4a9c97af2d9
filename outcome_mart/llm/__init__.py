"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.  Nothing else in the package imports
this one, so it can be installed or left out on its own.

``words`` and ``storage`` are shared helpers: vectorised word splitting, and
intermediate tables in the cluster's shared folder.
"""
