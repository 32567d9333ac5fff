"""Starloom: a star-schema order warehouse on Spark, fed by nightly extracts and change feeds."""
