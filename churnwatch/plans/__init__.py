"""Named jobs: each takes a Spark session and the folder holding the tables
and returns a lazy DataFrame built from the operators."""
