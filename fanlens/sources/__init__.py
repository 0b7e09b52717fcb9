"""Reading and writing: stored tables, files, streams and topic transports."""
