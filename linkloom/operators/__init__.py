"""DataFrame transformations.

Operators share three schemas:

* edges, also called a matrix: ``(src, dst, weight)``, one row per pair, ``src`` as the row index;
* nodes: ``(id)``, one row per id;
* a vector: ``(id, value)``, one row per id, with missing ids treated as 0.

Ids are non-null BIGINT and numbers are finite DOUBLE. Operators that take both edges and nodes
expect both endpoints of every edge to be in nodes. ``operators.edges`` cleans raw logs into this
form.
"""
