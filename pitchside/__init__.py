"""Tag short social posts about football clubs and report on the mentions.

The package is a set of Spark DataFrame functions:

* ``functions`` — column expressions: text cleaning, tokenisation, word counts,
  literal alternation patterns, time formatting.
* ``sources`` — table and dictionary readers, wire formats (raw posts, search
  responses, enriched mentions) and the date-partitioned serving table.
* ``operators`` — enrichment (teams, contexts, words, one row per mention),
  ingest filters, reports and dictionary diagnostics.
* ``streaming`` — the same enrichment and loading as Structured Streaming jobs.
* ``plans`` — ready-made jobs that read a folder of tables and return a result.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
