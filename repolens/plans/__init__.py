"""Jobs of the warehouse: each takes a session and the folder of input tables.

The functions named after datasets (``language_summary``, ``repo_top``, ...) build that dataset
from the raw inputs in one run; ``marts_refresh``, ``site_release`` and ``monthly_refresh_run``
chain several of them and write their tables.
"""
