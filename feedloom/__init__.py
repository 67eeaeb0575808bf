"""feedloom: curate nested JSON feeds into queryable tables with Spark.

The package turns the raw records of a user feed and a message feed into
curated tables (current users, their attributes and subscriptions, the
message table), answers analytics and data-quality questions over them,
publishes encrypted copies of personal columns and keeps dated archives.

Layout:

* ``functions`` - column expressions (time parsing, e-mail rules, Fernet).
* ``operators`` - DataFrame transforms that work on any table.
* ``sources`` / ``sinks`` - reading feeds and writing snapshots and archives.
* ``plans`` - the questions and jobs, composed from the above.
* ``streaming`` - the same work on feeds read as streams.
"""

__version__ = "0.1.0"
