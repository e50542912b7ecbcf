"""Replay requests of all kinds in parallel, with the same result as sequential execution.

A request's verdict depends on earlier requests only through a few *cells*, or units of keyed state:
the user, listings and loan it references, an email, a table's id counter. Every request reads its
cells, and an accepted request updates them. All requests can therefore be evaluated at once: reads
and writes are partitioned by cell and ordered by ``turn`` (the request's sequence number), running
aggregates give each request the state as of its turn, and it is re-evaluated against that state.

Requests that follow a change to one of their cells are re-evaluated until a fixed point is reached.
Since a verdict depends only on earlier turns, each pass resolves at least one more request in every
dependency chain, and the only fixed point is the sequential result. The number of passes depends on
the longest chain, and the size of each pass on the changes made in the previous one.
"""
