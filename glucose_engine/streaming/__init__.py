"""Structured Streaming jobs that keep the diary results current as rows arrive.

Each job reads its log as a file stream, keeps progress (and any state) in a
checkpoint under the workspace, and writes every micro-batch to a folder named
by its batch id with overwrite, so a batch replayed after a failure replaces
its own output and nothing is applied twice.  ``final_*`` helpers read the
sink back and give the result as of the last batch.
"""
