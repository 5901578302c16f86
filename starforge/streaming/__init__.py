"""Structured Streaming jobs over landing log files.

Every job reads new JSON-lines log files with the declared log schema, keeps
its progress in a checkpoint folder, and can be stopped and restarted at any
time: a file is processed once, and a run with no new files changes nothing.
``max_files_per_trigger`` bounds how many files one micro-batch takes, so a
large backlog is worked off in steps of known size.
"""
