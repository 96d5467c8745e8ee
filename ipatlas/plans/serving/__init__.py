"""Jobs for the lookup service's storage, queries and responses."""
