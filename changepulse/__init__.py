"""changepulse: statistics over a wiki change feed, as Spark jobs.

The library reads landed server-sent frames of a change feed and the records
of a keyed change topic, cleans and decodes them, and computes:

* windowed counts of page creations and edits by bots and humans per host,
  at 1 hour, 24 hours, 7 days and 30 days, with an optional late cut-off;
* action totals and rankings of the most active users, hosts and pages;
* running token counts over the raw topic values;
* restart bookkeeping from a consumer group's committed positions.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function that works on batch and, where Spark allows, streaming DataFrames.
Jobs that read tables by name and write their outputs live in
:mod:`changepulse.plans` and :mod:`changepulse.streaming`.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
