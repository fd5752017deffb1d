"""Spark jobs for flight reports, a gazetteer, a social graph and player accounts.

Package layers, from lowest to highest:

* ``functions``: column expressions.
* ``storage``: table output, scratch space and versioned directories.
* ``operators``: domain-agnostic ``DataFrame -> DataFrame`` building blocks.
* ``sources``: schemas, stored tables and raw text feeds.
* ``plans``: domain-specific ``DataFrame -> DataFrame`` transformations.
* ``jobs`` and ``streaming``: rerunnable pipelines that take paths and write tables.
* ``queries``: every query and job exposed as a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
