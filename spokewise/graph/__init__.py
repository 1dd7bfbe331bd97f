"""Graph algorithms implemented as DataFrame joins and aggregations.

Nodes use a ``node`` column and edges (``links``) use ``src`` and ``dst``. The graph stays
distributed: each iteration returns only a few convergence metrics to the driver and checkpoints its
state to shared storage, so losing an executor costs at most one pass.
"""
