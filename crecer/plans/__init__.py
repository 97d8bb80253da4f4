"""Jobs: each takes a Spark session and a folder of input tables, runs one
step or report over the whole tables, writes what it must persist under the
shared checkpoint folder, and returns its result as a DataFrame."""
