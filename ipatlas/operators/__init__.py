"""DataFrame-to-DataFrame transformations, independent of table names, files and databases."""
