"""Structured Streaming jobs that incrementally update tables as files arrive.

Exports can arrive many days late and no row may be dropped, so watermarks are not used. Small
state is kept in Spark's state store. State that grows with the logs is kept in persisted tables,
where each micro-batch reads and writes only the affected weeks.

Each job stores its checkpoint and tables under a single ``output`` folder. When restarted on that
folder, it resumes without losing or double-counting rows.
"""
