"""Jobs: each reads the tables of one data folder and returns a result DataFrame."""
