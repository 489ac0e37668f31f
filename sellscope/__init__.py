"""sellscope: sell-in / sell-out channel analytics as Spark DataFrame jobs.

A manufacturer invoices its customers (sell-in); distributors report what they
sell on to points of sale (sell-out). This package cleans both raw extract
feeds, aligns them month by month and derives KPIs, rankings, shares, growth,
smoothing forecasts and what-if sell-through plans.

Layout:

* ``functions``  -- Column expressions (month grammar, number parsing, formats).
* ``sources``    -- Readers and writers: raw tables, locale CSV, workbooks.
* ``operators``  -- Composable ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- End-to-end jobs over a data folder (ETL, KPIs, forecasts).
* ``streaming``  -- Incremental and streaming versions of the loaders.
"""

__version__ = "0.1.0"
