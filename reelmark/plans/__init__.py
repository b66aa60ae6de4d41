"""Named queries: each takes a session and a data set folder and returns a DataFrame.

A query binds a report, job or model of the library to the tables of the data set. Whatever the job
writes goes to scratch space, so a query can be run at any time without side effects; call the job
itself, or use the command line, to keep its output.

Where SQL can state a query's result, a constant named after the query does so in DuckDB's dialect.
It is a second, independent definition, and the tests hold the query to it.
"""
