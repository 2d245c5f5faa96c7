"""Composed film jobs, one ``(spark, base_dir)`` function per published query."""
