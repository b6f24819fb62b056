"""Jobs: each takes a session and the folder of input tables and returns a
DataFrame (plus any tables it is meant to write)."""
