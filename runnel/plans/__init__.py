"""Jobs over the raw tables.  Each public job takes ``(spark, root)``, where
``root`` is the folder holding the tables, and returns a DataFrame."""
