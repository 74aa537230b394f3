"""The named jobs, each a function of (spark, root) over the folder holding the raw tables."""
