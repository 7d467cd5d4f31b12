"""Incremental jobs on Structured Streaming.

Each job reads delivery files from a folder as they arrive, keeps its
progress and state in a checkpoint folder, and commits its output table
once per micro-batch from foreachBatch. Every batch writes outputs keyed by
its batch id. A batch replayed after a failure keeps its committed output
(the replay computes the same rows) and only replaces its own unfinished
output, never adding to it: a stopped job restarts from the checkpoint
without losing or repeating lines.
"""
