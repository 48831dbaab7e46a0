"""Readers that turn stored pages, trip files, SQL dumps and databases into DataFrames."""
