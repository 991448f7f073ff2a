"""Streaming versions of the extract, the load and the live reports.

No job sets an event-time watermark: a point-of-sale terminal may upload a sale weeks late, and it
must still count toward its sale date. Every job resumes from its checkpoint and is idempotent
when Spark replays a micro-batch after a crash.
"""
