"""DataFrame-to-DataFrame operators built on Spark SQL built-ins."""
