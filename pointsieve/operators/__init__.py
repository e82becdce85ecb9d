"""DataFrame-to-DataFrame transformations.

Two input schemas are common:

* *points*: a unique integer ``point_id`` and the doubles ``x`` and ``y``, as returned by
  ``points.filter_valid_points``;
* *items*: a unique ``seq`` that gives the arrival order and a non-null ``item``, as returned by
  ``frequency.deduplicate_arrivals``.

Operators that take ``by`` group on those columns and process each group independently, including
groups with null keys. Column names must be plain identifiers. Operators may scan their input several
times, so pass a stored or checkpointed table rather than the result of an expensive computation.
"""
