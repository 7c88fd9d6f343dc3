"""Jobs and named queries: each takes a session and the folder of raw order
files and returns a DataFrame (jobs also write their tables)."""
