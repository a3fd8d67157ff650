"""Structured Streaming jobs over the speed topic.

Every job reads the topic with an explicit schema, runs with a checkpoint
folder so a restart resumes where it stopped, and writes each result row once:
either through an append-mode file sink (exactly once through the sink's log)
or through ``foreachBatch`` writes that replace the output of their own batch
id, so a replayed batch rewrites the same rows.
"""
