"""Jobs over the landed tables.

Each job takes a Spark session and the folder holding the landed tables, reads the
tables it needs and returns its result as a DataFrame.  Jobs with side effects
(publishing, quarantining, table writes, streams) perform them in a fresh folder
below the session's checkpoint directory before returning their result.
"""
