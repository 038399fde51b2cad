"""DataFrame-to-DataFrame operators: each takes and returns DataFrames and adds no action.

* ``records``: split delimited lines into fields (``parse_exact``, ``parse_bounded``,
  ``parse_ragged``), validate and name them, render typed values as cell text, map fields to
  cells by position, count what a load read and kept.
* ``cells``: unpivot records into cells, resolve versions (``latest``, ``upsert``,
  ``latest_records``), and read cells back as rows, maps, flat columns or by key.
* ``keys``: natural, dated, hashed, hash-prefixed, ordinal, salted and digest row keys.
* ``ranking``: exact ranks without single-task windows (``exact_rank``, ``rank_by_offset``,
  ``rank_within``).
* ``layout``: split keys, key-range assignment (inline or by a distributed sort) and salt
  routing.
* ``index``: secondary index entries and stale-entry detection.
* ``views``: SQL preview through a temporary view.
"""
