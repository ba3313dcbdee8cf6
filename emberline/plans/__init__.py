"""Jobs: each runs one operator chain over the tables in a folder, writing what it publishes."""
