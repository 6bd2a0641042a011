"""clickmart: a PySpark clickstream warehouse for an online shop.

Landing snapshots of browser, location, device and geography events are typed
into RAW tables, accumulated in stores that keep every version, and turned
into reporting tables on funnels, purchases, traffic sources and buyers.
Entry points: :mod:`clickmart.queries` (one function per job over a table
folder), :mod:`clickmart.plans.pipeline` (the warehouse jobs) and
``python -m clickmart`` (the same from a shell).
"""

__version__ = "0.1.0"
