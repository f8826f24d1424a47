"""End-to-end jobs and named queries.

Each query function takes a session and the folder holding the input tables and
returns a DataFrame; jobs that publish outputs write under the session's shared
checkpoint folder unless given an output folder.
"""
