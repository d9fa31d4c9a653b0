"""Jobs: each function takes a SparkSession and the folder holding the raw sources and returns
the job's result as a DataFrame.  Jobs that must store tables write them under a fresh folder in
the session's shared work folder (see :mod:`casepanel.session`).

Beside a job's module, ``<job>.sql`` holds an independent SQL statement of the same result over
the raw tables, used by the test suite as a second opinion.
"""
