"""Streaming jobs that update tables as new files or loads arrive in a source table.

Each job stores its checkpoint in its target and resumes from it on restart.
No job uses a watermark: late-arriving sales are always counted, so batch boundaries, arrival order
and restarts never change a result.
"""
