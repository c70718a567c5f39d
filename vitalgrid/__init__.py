"""vitalgrid: a Spark warehouse for public-health indicators linked to insurance
customers and employer accounts.

Layers:

* ``sources``    -- landing raw extracts, reading tables, versioned table storage.
* ``functions``  -- column expressions (text matching, number parsing, keys).
* ``operators``  -- DataFrame-to-DataFrame building blocks (profiling, cleaning,
  dimensions, facts, bridge, constraints, top-k helpers).
* ``plans``      -- whole jobs over the stored tables (warehouse refresh,
  integration views, reports, arrival monitoring).
* ``streaming``  -- the incremental bridge refresh.
"""

__version__ = "0.1.0"
