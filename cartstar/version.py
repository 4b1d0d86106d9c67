"""The version of the rows that jobs store and of the state that streams keep.

Stored tables and stream checkpoints are used again only under the same version.
Raise it when a change alters what a job stores; other edits leave tables and
checkpoints in use. It also holds when the package runs from a zip file.
"""

ROWS_VERSION = "3"
