"""Audience tags on Spark.

Raw page-event logs become weighted per-user tag profiles; daily profiles
fold into a merged history; a day's increment is selected; and device and
user tag tables are exported as sharded key-value bulk-load command files.

Subpackages:

- ``functions``: column expressions (strict JSON reads, profile lines,
  base-62 codes, RESP frames, shard numbers);
- ``operators``: DataFrame-to-DataFrame steps;
- ``sources``: readers, writers and file-system helpers;
- ``plans``: the jobs, each taking a session and a tables folder;
- ``streaming``: the same profiles maintained from a streamed log.
"""
